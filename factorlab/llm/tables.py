"""Schemas of the corpus tables and running totals over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.session import checkpoint_root

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

#: White space as every operator here understands it: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table with its declared schema; registers the shared checkpoint folder."""
    checkpoint_root(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def same(left: DataFrame, right: DataFrame, columns: list[str]):
    """Join condition under which nulls equal nulls."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def running_totals(rows: DataFrame, order: list[str], value: str, by: list[str] | None = None) -> DataFrame:
    """Add ``total``: the sum of ``value`` up to and including each row, in ``order``, within each ``by`` group.

    No task holds a whole group: rows are range-partitioned and stored, each partition sums its own
    rows, and the partitions' totals (one row per partition and group) are carried forward.  Rows that
    are equal in ``order`` count one after another.
    """
    by = by or []
    laid = (rows.repartitionByRange(*[F.col(c) for c in by + order])
            .withColumn("part", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy("part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (laid.groupBy("part", *by).agg(F.sum(value).alias("in_part"))
             .withColumn("before", F.coalesce(F.sum("in_part").over(earlier), F.lit(0))))
    summed = laid.withColumn("in_order", F.sum(value).over(inside))
    return (summed.join(parts, same(summed, parts, ["part", *by]))
            .select(*[summed[c] for c in rows.columns], (F.col("before") + F.col("in_order")).alias("total")))
