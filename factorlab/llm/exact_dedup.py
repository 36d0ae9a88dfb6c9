"""Exact de-duplication: Bloom filtering in two passes, so that unique documents never shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm import bloom
from factorlab.llm.tables import SPACE

#: The same groups in SQL, for tables that one machine can hold.
REPEAT_GROUPS_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept, text_sha256
FROM hashed WINDOW same_text AS (PARTITION BY text_sha256)
"""

#: A group is large from so many copies on, or from this part of all rows: at most LARGE_GROUPS groups are.
LARGE_GROUP, LARGE_GROUPS = 1000, 100_000


def text_hash(text: Column) -> Column:
    """SHA-256 (hex) of a text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " "), 256)


def repeat_groups(docs: DataFrame) -> DataFrame:
    """Say for each row of ``docs`` (doc_id, text) which document of its text stays.

    Returns doc_id, keep_id (the smallest doc_id with that text), group_size, kept and text_sha256, one row
    per input row; other input columns are not read.  Of rows that repeat a doc_id and a text, one is kept.
    A null doc_id comes after all others.  An empty table gives an empty result.

    The first pass counts how often each bit of a Bloom filter is set; only rows whose two bits were both
    set more than once can have a copy.  Those are grouped, with partial sums before the shuffle; all
    others pass straight through as groups of one.  Rows learn their group by a join; large groups, of which
    there are at most ``LARGE_GROUPS``, are broadcast, so no task gets all copies of a frequent text.
    """
    rows = docs.select("doc_id", text_hash(F.col("text")).alias("text_sha256"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    total = rows.count()
    words = bloom.words_for(total)
    maybe, single = bloom.split(rows, rows["text_sha256"],
                                bloom.build(rows, rows["text_sha256"], words, at_least=2), words)
    groups = maybe.groupBy("text_sha256").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"),
        F.count(F.lit(1)).alias("group_size")).checkpoint()
    large = F.col("group_size") > max(LARGE_GROUP, total // LARGE_GROUPS)
    frequent = F.broadcast(groups.filter(large))
    others = maybe.join(frequent, "text_sha256", "left_anti").join(groups.filter(~large), "text_sha256")
    repeated = maybe.join(frequent, "text_sha256").unionByName(others).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    return repeated.unionByName(single.select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, the one with the smallest doc_id; all columns stay as they are.

    Rows that can't have a copy pass through where they are read.  Of the others, each task sends at most
    one row per text to the shuffle, so a text with any number of copies is no hot key.
    """
    key = text_hash(docs["text"])
    words = bloom.words_for(docs.count())
    maybe, single = bloom.split(docs, key, bloom.build(docs, key, words, at_least=2), words)
    first = Window.partitionBy("kept text hash").orderBy(F.col("doc_id").asc_nulls_last())
    kept = (maybe.withColumn("kept text hash", text_hash(F.col("text")))
            .withColumn("place in group", F.row_number().over(first))
            .filter(F.col("place in group") == 1).select(*[F.col(f"`{c}`") for c in docs.columns]))
    return single.unionAll(kept)
