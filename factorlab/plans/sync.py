"""Snapshot exchange: decide which datasets are stale and replace them wholesale.

Dataset payloads live in stores partitioned by ``dataset``.  A refresh is a
dynamic partition overwrite: only the partitions of refreshed datasets are
replaced, each as a whole, and a dataset whose remote payload is absent keeps
its old data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlab import schemas
from factorlab.operators.snapshots import manifest_times, snapshot_freshness
from factorlab.session import path_exists
from factorlab.sources.sinks import publish, read_published

REFRESH_SCHEMA = "dataset string, reason string, refreshed boolean, rows bigint"


def read_datasets(spark: SparkSession, store: str) -> DataFrame:
    """A store partitioned by ``dataset``, whose names stay text even where they look like numbers."""
    fields = spark.read.parquet(store).schema
    return spark.read.schema(T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "dataset" else f.dataType) for f in fields])).parquet(store)


def refresh_job(spark: SparkSession, decisions: DataFrame, remote_store: str, local_store: str) -> DataFrame:
    """Replace every dataset marked for refresh with its remote payload.

    Returns one row per dataset marked for refresh: whether a payload was found
    and copied, and how many rows it holds.
    """
    stale = decisions.where(F.col("refresh")).select("dataset", "reason")
    if not path_exists(spark, remote_store):
        return stale.select("dataset", "reason", F.lit(False).alias("refreshed"), F.lit(0).cast("bigint").alias("rows"))
    payload = read_datasets(spark, remote_store).join(stale.select("dataset"), "dataset", "left_semi")
    (payload.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dataset").parquet(local_store))
    copied = read_datasets(spark, local_store).join(stale.select("dataset"), "dataset", "left_semi") \
        .groupBy("dataset").agg(F.count("*").alias("rows"))
    present = payload.select("dataset").distinct().withColumn("refreshed", F.lit(True))
    return (stale.join(present, "dataset", "left").join(copied, "dataset", "left")
            .select("dataset", "reason", F.coalesce("refreshed", F.lit(False)).alias("refreshed"),
                    F.when(F.col("refreshed"), F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("rows")))


def sync_job(spark: SparkSession, manifests: DataFrame, remote_store: str, local_store: str, state_root: str,
             force: bool = False) -> DataFrame:
    """Compare manifests, refresh stale datasets and record what was done.

    After a refresh the dataset's remote manifest becomes its local manifest
    (a new version of the manifest table), and a summary of each refreshed
    manifest -- symbol count and date range -- is appended to the sync log.
    Returns the freshness decisions.
    """
    decisions = snapshot_freshness(manifest_times(manifests), force=force)
    decisions.persist()
    try:
        done = refresh_job(spark, decisions, remote_store, local_store)
        refreshed = done.where(F.col("refreshed")).select("dataset")
        m = manifests.dropDuplicates(["dataset", "side"])
        promoted = m.where(F.col("side") == "remote").join(refreshed, "dataset", "left_semi") \
            .withColumn("side", F.lit("local"))
        kept = m.join(promoted.select("dataset", "side"), ["dataset", "side"], "left_anti")
        publish(kept.unionByName(promoted), f"{state_root}/manifests")
        log = (promoted.join(done, "dataset")
               .select(F.current_timestamp().alias("synced_at"), "dataset", "reason", "exported_at",
                       "symbol_count", "date_range", "rows"))
        log.write.mode("append").parquet(f"{state_root}/sync_log")
    finally:
        decisions.unpersist()
    # The decisions depend only on the input manifests, which the job does not change.
    return decisions.select("dataset", "refresh", "reason", "remote_utc", "local_utc")


def current_manifests(spark: SparkSession, state_root: str) -> DataFrame | None:
    return read_published(spark, f"{state_root}/manifests", schema=schemas.MANIFESTS)
