"""Snapshot manifests: export times and the refresh decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions.times import parse_export_time, trim_space


def manifest_times(manifests: DataFrame) -> DataFrame:
    """Parse each manifest's export time into UTC, telling missing from unparsable."""
    rows = manifests.dropDuplicates(["dataset", "side"])
    trimmed = trim_space("exported_at")
    parsed = parse_export_time("exported_at")
    state = (F.when(F.col("exported_at").isNull() | (trimmed == ""), F.lit("missing"))
             .when(parsed.isNull(), F.lit("unparsable")).otherwise(F.lit("ok")))
    return rows.select("dataset", "side", "exported_at", parsed.alias("exported_utc"), state.alias("state"))


def snapshot_freshness(times: DataFrame, force: bool = False) -> DataFrame:
    """Per dataset: whether the remote snapshot should replace the local one, and why.

    The first matching rule decides, in this order: forced, no remote manifest,
    no local manifest, remote time missing, local time missing, either time
    unparsable, remote strictly newer, otherwise not newer.
    """
    r = times.where(F.col("side") == "remote").select(
        "dataset", F.col("exported_utc").alias("remote_utc"), F.col("state").alias("rs"))
    l = times.where(F.col("side") == "local").select(
        "dataset", F.col("exported_utc").alias("local_utc"), F.col("state").alias("ls"))
    j = r.join(l, "dataset", "full")
    def d(refresh: bool, reason: str):
        return F.struct(F.lit(refresh).alias("refresh"), F.lit(reason).alias("reason"))

    decision = (F.when(F.lit(force), d(True, "forced"))
                .when(F.col("rs").isNull(), d(False, "no_remote"))
                .when(F.col("ls").isNull(), d(True, "no_local"))
                .when(F.col("rs") == "missing", d(False, "remote_time_missing"))
                .when(F.col("ls") == "missing", d(True, "local_time_missing"))
                .when((F.col("rs") == "unparsable") | (F.col("ls") == "unparsable"), d(False, "unparsable"))
                .when(F.col("remote_utc") > F.col("local_utc"), d(True, "remote_newer"))
                .otherwise(d(False, "not_newer")))
    return j.select("dataset", decision.alias("d"), "remote_utc", "local_utc").select(
        "dataset", F.col("d.refresh").alias("refresh"), F.col("d.reason").alias("reason"), "remote_utc", "local_utc")
