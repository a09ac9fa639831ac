"""Jobs return the same rows whatever the session's runtime settings."""

import pytest

from fanout.plans import jobs
from tests.helpers import duckdb_rows, rows_of

SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture
def other_settings(spark):
    previous = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name,statement", [
    ("regional_export", jobs.REGIONAL_EXPORT_SQL),
    ("regional_export_custom_rules", jobs.REGIONAL_EXPORT_CUSTOM_RULES_SQL),
    ("rerun_change_summary", jobs.RERUN_CHANGE_SUMMARY_SQL),
    ("verified_export", jobs.VERIFIED_EXPORT_SQL),
    ("listing_manifest", jobs.LISTING_MANIFEST_SQL),
    ("incomplete_exports", jobs.INCOMPLETE_EXPORTS_SQL),
])
def test_jobs_match_under_other_settings(spark, tables_root, other_settings, name, statement):
    tables_dir = f"{tables_root}/sf0.01"
    _, expected = duckdb_rows(tables_dir, statement)
    assert rows_of(getattr(jobs, name)(spark, tables_dir)) == expected
