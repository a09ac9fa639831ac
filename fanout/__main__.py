"""Run one named job over a folder of tables: ``python -m fanout <job> <tables_dir>``.

Without ``--output`` the first rows are shown; with it the whole result is
written as Parquet (or CSV) to that path. Under ``spark-submit`` the session
comes from the submit settings.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fanout.plans import jobs


def job_names() -> list[str]:
    """Public functions of the jobs module taking (spark, tables_dir)."""
    names = []
    for name in jobs.__all__:
        fn = getattr(jobs, name)
        if inspect.isfunction(fn) and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fanout", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the whole result here instead of showing rows")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fanout-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
