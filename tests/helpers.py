import datetime
import decimal
import os

import duckdb


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _order(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_order)


def duckdb_rows(tables_dir, statement):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM '{tables_dir}/{f}'")
    result = con.execute(statement)
    columns = [d[0] for d in result.description]
    return columns, sorted((tuple(normalise(v) for v in r) for r in result.fetchall()), key=_order)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()
