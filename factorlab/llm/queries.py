"""The corpus jobs over whole tables: each takes (spark, root), root holding ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm import (
    exact_dedup, licence_scan, mixing, neighbours, pieces, repeated_passages, secret_scan, sharding, simhash,
    token_alignment, token_store, toxicity)
from factorlab.llm.tables import read
from factorlab.session import work_dir


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix(read(spark, root, "documents"))


def exact_repeats(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which document with the same text stays."""
    return exact_dedup.repeat_groups(read(spark, root, "documents"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as a compressed store and read every document back from it."""
    store = work_dir(spark, "token-store")
    token_store.write(read(spark, root, "documents"), store, token_store.default_tokenizer("word_bpe_49k.json"))
    return token_store.read(spark, store, with_ids=False)


def piece_digests(docs: DataFrame, *more: str) -> DataFrame:
    """Counts and hashes of each document's SentencePiece ids and of the text they decode to.

    ``more`` names further columns of the encoding to return, such as ``ids``.
    """
    encoded = pieces.encode_documents(docs, token_store.default_tokenizer("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.get("ends", F.size("ends") - 1), F.lit(0)).cast("long").alias("bytes_covered"), *more)


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece digests of all documents."""
    return piece_digests(read(spark, root, "documents"))


def near_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_groups(read(spark, root, "documents"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and a digest of the secrets in each document."""
    found = secret_scan.find_secrets(read(spark, root, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(joined(F.filter("spans", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    found = licence_scan.find_licences(read(spark, root, "documents"))
    starts = F.transform("places", lambda p: p.start.cast("long"))
    labels = lambda spans: F.transform(spans, lambda s: s.label)
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(labels("places")).alias("base_labels"),
        joined(F.concat(labels("places"), labels("notices"))).alias("labels"), "score")


#: Shards of the training set.
SHARDS = [f"shard-{n:03d}" for n in range(256)]


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document."""
    return sharding.place(read(spark, root, "documents"), SHARDS)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from the labels that aren't held out."""
    docs = read(spark, root, "documents")
    return toxicity.score(docs, toxicity.fit(docs, read(spark, root, "labels")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return neighbours.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and a hash of what is left of it."""
    left = repeated_passages.remove_repeats(read(spark, root, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in each document."""
    return token_alignment.align(read(spark, root, "documents"), token_store.default_tokenizer("byte_bpe_50k.json"),
                                 token_store.default_tokenizer("piece_bpe_32k.model"))
