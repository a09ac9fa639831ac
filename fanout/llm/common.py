"""Helpers shared by the text-corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fanout.session import fresh_dir

BLOCK_BYTES = 1 << 20


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later jobs read these files instead of repeating the work, and an executor
    that is lost takes none of them along.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(name: str, columns: Iterable[str]) -> str:
    """``name``, lengthened until none of the columns is called so."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose ``column`` holds about ``limit`` bytes; a longer value stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        total, start = 0, 0
        for i, size in enumerate(sizes):
            if total and total + size > limit:
                yield batch.slice(start, i - start)
                total, start = 0, i
            total += size
        if batch.num_rows > start:
            yield batch.slice(start)


def utf8(texts: pa.Array) -> list[bytes]:
    """The values' UTF-8 bytes; null counts as empty."""
    return texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pylist()


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that equal ones stay equal and all bits depend on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values
