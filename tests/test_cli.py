"""The command line lists every named job and runs one."""

import pyarrow.parquet as pq

from fanout.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "regional_export" in names and "incomplete_exports" in names
    assert len(names) >= 37


def test_runs_a_job_to_parquet(spark, tables_root, scratch):
    main(["distinct_states", f"{tables_root}/sf0.001", "--output", f"{scratch}/out"])
    table = pq.read_table(f"{scratch}/out")
    assert table.column_names == ["State", "slug", "n_rows"]
    assert sum(table.column("n_rows").to_pylist()) == 700
