"""Preparation of a text corpus for training, from raw documents to packed token sequences.

Every stage reads what the stage before has written, so a lost executor costs
at most the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.llm.common import free_name, saved
from fanout.llm.decontaminate import without_benchmark_passages
from fanout.llm.packing import packed_documents
from fanout.llm.quality import without_poor_text
from fanout.llm.repeats import without_repeats
from fanout.llm.simhash import without_near_duplicates
from fanout.llm.tokens import default_tokenizer_file
from fanout.sources.tables import table


def reject_poor_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds unlikely for their language."""
    return without_poor_text(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line and passage in its earliest document only; lengths follow the new texts."""
    spans = free_name("removed_spans", docs.columns)
    kept = without_repeats(docs, removed=spans).drop(spans)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return without_benchmark_passages(docs, table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the remaining documents and place them in training sequences."""
    return packed_documents(docs, default_tokenizer_file())


STAGES = [
    ("quality_classifier", reject_poor_text),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_lines),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a table folder; returns the packed token ids of what remains."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
