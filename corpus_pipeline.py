"""Prepares the stored documents for training: filter, deduplicate, decontaminate, redact, pack.

Every stage takes ``(spark, docs, folder)`` and works on all rows that the one
before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm import decontamination, packing, personal_data, quality_rules, simhash
from ledgerworks.llm.components import stored
from ledgerworks.llm.texts import text_or_empty


def _without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in what ``dropped`` returns for their ``doc_id, text``.

    Rows without an id are told apart by numbers above all ids. These follow the
    rows' places in the input files, so ``docs`` should be a stored table.
    """
    number = F.lit((1 << 63) - 1) - F.monotonically_increasing_id()
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), number).alias("id"))
    ids = dropped(rows.select(F.col("id").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("id")).distinct()
    return rows.join(ids, "id", "left_anti").select("row.*")


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a quality rule rejects, null and empty texts among them."""
    return quality_rules.passing(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    A row repeated under one id is one document, and its rows stay. Rows without
    an id are documents of their own, and give way to those with one.
    """
    return _without(docs, lambda rows: simhash.near_duplicates(rows).where("doc_id <> component_id"))


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the stored benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, lambda rows: stored(decontamination.contaminated(rows, benchmark), "leaks"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew; a null text becomes empty."""
    cleaned = docs.withColumn("text", personal_data.redacted(text_or_empty("text")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and places every piece in a training sequence."""
    return packing.packed_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_leaked),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
