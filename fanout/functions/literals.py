"""Small literal tables built inside the JVM, without a Python-side RDD."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A table of code-sized literal rows as one inlined array of structs.

    ``createDataFrame`` on a Python list plans a scan of a Python RDD, which
    starts Python workers just to read constants; an inlined literal stays in
    the JVM and in whole-stage code generation.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    fields = st.fields
    if not rows:
        empty = F.array().cast(f"array<{st.simpleString()}>")
        return spark.range(1).select(F.inline(empty))
    structs = [F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
