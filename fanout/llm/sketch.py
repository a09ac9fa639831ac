"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed share of the hash range, so its
size follows the text's. The sketch of a union is the union of sketches, and
containment can be estimated between texts of very unequal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanout.llm.common import blocks, utf8
from fanout.llm.words import shingles, split_words

SHINGLE_WORDS = 5
KEPT_SHARE = 0.125


def _sketch(words: np.ndarray, width: int, share: float) -> np.ndarray:
    if not len(words):
        return np.empty(0, np.int64)
    hashes = np.unique(shingles(words, min(width, len(words))) >> np.uint64(32))
    return hashes[:max(1, np.searchsorted(hashes, np.uint64(share * 2**32)))].astype(np.int64)


def with_sketch(df: DataFrame, text: str, sketch: str, width: int = SHINGLE_WORDS,
                share: float = KEPT_SHARE) -> DataFrame:
    """Add column ``sketch``: the sorted 32-bit shingle hashes below ``share`` of their range.

    A text of fewer than ``width`` words is one shingle. A text with words keeps
    at least its smallest hash; null and texts without words have an empty
    sketch. An existing column of the same name is replaced.
    """
    df = df.drop(sketch)
    schema = df.withColumn(sketch, F.array(F.lit(0).cast("long"))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            words = split_words(utf8(batch.column(text)))
            sketches = [_sketch(words.hashes[a:b], width, share) for a, b in zip(words.bounds, words.bounds[1:])]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sketches])]).astype(np.int32)
            column = pa.ListArray.from_arrays(offsets, np.concatenate(sketches))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, sketch])

    return df.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among those of either text; 1 if neither has words."""
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, 1.0).otherwise(common / either)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other also has; 1 if neither has words."""
    smaller = F.least(F.size(a), F.size(b))
    return (F.when(F.size(a) + F.size(b) == 0, 1.0).when(smaller == 0, 0.0)
            .otherwise(F.size(F.array_intersect(a, b)) / smaller))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together."""
    return F.array_sort(F.array_union(a, b))
