"""Turn raw documents into a tokenized, de-duplicated, weighted training mix.

Each stage takes (spark, docs, root), root holding the other tables, and returns a DataFrame; its result is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.llm import exact_dedup, mixing, queries, simhash, toxicity
from factorlab.llm.tables import read
from factorlab.session import checkpoint_root, work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    checkpoint_root(spark)
    return toxicity.drop_toxic(docs, read(spark, root, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    checkpoint_root(spark)
    return exact_dedup.drop_repeats(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    checkpoint_root(spark)
    return simhash.drop_near_repeats(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    checkpoint_root(spark)
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of the documents, with digests to check them by."""
    return queries.piece_digests(docs, "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs, folder = read(spark, root, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
