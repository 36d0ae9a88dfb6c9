"""Streaming event-log ingest and live step timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators.events import lifecycle
from factorlab.session import path_exists
from factorlab.sources.events import parse_event_lines
from factorlab.streaming.common import latest_per_key, run_to_completion, write_batch

EVENT_SCHEMA = ("path string, line_no bigint, ts timestamp, level string, event string, run_id string, "
                "workspace_dir string, step string, message string, data string")
QUARANTINE_SCHEMA = "path string, line_no bigint, reason string, line string"
TIMELINE_SCHEMA = ("run_id string, step string, started_at timestamp, ended_at timestamp, "
                   "duration_seconds double, outcome string")


def event_ingest(lines_stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Parse event lines as they arrive into the events table and the quarantine.

    Each batch is parsed and written once, under its batch id: the partitions
    ``valid=true`` are the events and ``valid=false`` the quarantined lines.  No
    batch is kept in memory, so a task holds no more than it reads at a time.  A
    line delivered again is written again (copies parse alike); the readers keep
    each (path, line_no) once, so the stream holds no per-line state however
    many lines it has seen.
    """
    valid = F.col("reason").isNull()
    parsed = (parse_event_lines(lines_stream, dedup=False)
              .withColumn("valid", valid).withColumn("line", F.when(~valid, F.col("line"))))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_root}/lines", batch_id, ["valid"])

    run_to_completion(parsed.writeStream.foreachBatch(sink), checkpoint)


def _read_lines(spark: SparkSession, out_root: str, valid: bool, schema: str) -> DataFrame:
    path = f"{out_root}/lines"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # Copies from repeated deliveries collapse in a map-side combined aggregate.
    return (spark.read.schema(schema + ", batch_id bigint, valid boolean").parquet(path).where(F.col("valid") == valid)
            .drop("batch_id", "valid").dropDuplicates(["path", "line_no"]))


def read_events(spark: SparkSession, out_root: str) -> DataFrame:
    return _read_lines(spark, out_root, True, EVENT_SCHEMA)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return _read_lines(spark, out_root, False, QUARANTINE_SCHEMA)


def step_timeline_stream(lines_stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Keep each (run_id, step) timeline current as event lines arrive (update mode).

    The state is one row per (run_id, step).  Lines are not de-duplicated: the
    earliest start and the highest-ranked ending are the same however often a
    line is delivered.
    """
    parsed = parse_event_lines(lines_stream, dedup=False).where(F.col("reason").isNull())
    lc = lifecycle(parsed)
    rank = (F.when(F.col("suffix") == "failed", 3).when(F.col("suffix") == "completed", 2)
            .when(F.col("suffix") == "skipped", 1))
    ending = F.when(F.col("suffix") != "started", F.struct("ts", rank.alias("rk"), F.col("suffix").alias("out")))
    agg = lc.groupBy("run_id", "step").agg(
        F.min(F.when(F.col("suffix") == "started", F.col("ts"))).alias("started_at"),
        F.max(ending).alias("e"))
    timeline = agg.select(
        "run_id", "step", "started_at", F.col("e.ts").alias("ended_at"),
        ((F.unix_micros(F.col("e.ts")) - F.unix_micros("started_at")) / F.lit(1_000_000.0)).alias("duration_seconds"),
        F.coalesce(F.col("e.out"), F.lit("open")).alias("outcome"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_root}/timeline", batch_id)

    run_to_completion(timeline.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_timeline(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_per_key(spark, f"{out_root}/timeline", ["run_id", "step"], TIMELINE_SCHEMA).select(
        "run_id", "step", "started_at", "ended_at", "duration_seconds", "outcome")
