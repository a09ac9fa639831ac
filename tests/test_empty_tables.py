"""Every named job runs on tables that have their schemas but no rows."""

import os

import pytest

from fanout.__main__ import job_names
from fanout.plans import jobs

TABLES = ["restaurants", "restaurants_next", "state_rules", "object_listing", "documents"]


@pytest.fixture(scope="module")
def empty_tables(spark, tables_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name in TABLES:
        schema = spark.read.parquet(f"{tables_root}/sf0.001/{name}.parquet").schema
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", job_names())
def test_job_runs_on_empty_tables(spark, empty_tables, name):
    rows = getattr(jobs, name)(spark, empty_tables).collect()
    # rule_hits always reports the rows no rule decides, here none.
    assert rows == ([(None, None, None, 0)] if name == "rule_hits" else [])
