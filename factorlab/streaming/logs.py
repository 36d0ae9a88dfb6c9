"""Streaming captured-output jobs: live line counts and events with raw text logs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions.text import line_increment, decode_utf8, strip_trailing_newlines
from factorlab.operators import logs as L
from factorlab.session import path_exists
from factorlab.streaming.common import latest_per_key, run_to_completion, write_batch

RECORD_SCHEMA = ("run_id string, seq bigint, ts timestamp, step string, stream_name string, is_chunk boolean, "
                 "payload binary, bucket bigint, blk bigint")
#: Groups of runs that are stored together, so that the number of folders doesn't grow with the runs.
BUCKETS = 64
TOTALS_SCHEMA = "run_id string, stream_name string, blk bigint, total bigint"
RAW_LOG_SCHEMA = "run_id string, blk bigint, console string, stdout_text string, stderr_text string"
COUNTS_SCHEMA = "run_id string, stdout_line_count bigint, stderr_line_count bigint, stderr_nonempty boolean"
EVENT_SCHEMA = ("run_id string, seq bigint, ts timestamp, level string, event string, step string, "
                "message string, text string, line_count bigint, bytes bigint")


def log_counts_stream(records_stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Keep every run's stdout and stderr line counts current (update mode, state in the checkpoint)."""
    valid = L.valid_records(records_stream)
    counts = L.log_counts(valid)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_root}/counts", batch_id)

    run_to_completion(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_per_key(spark, f"{out_root}/counts", ["run_id"], COUNTS_SCHEMA).select(
        "run_id", "stdout_line_count", "stderr_line_count", "stderr_nonempty")


def event_rows(numbered: DataFrame) -> DataFrame:
    """Events of decoded valid records that already carry their running ``line_count``."""
    is_chunk = F.col("is_chunk")
    stream = F.col("stream_name")
    return numbered.select(
        "run_id", "seq", "ts",
        F.when(stream == "stderr", F.lit("ERROR")).otherwise(F.lit("INFO")).alias("level"),
        F.concat(F.lit("miner_"), stream, F.when(is_chunk, F.lit("_chunk")).otherwise(F.lit("_line"))).alias("event"),
        "step",
        F.concat(F.lit("Captured "), stream, F.when(is_chunk, F.lit(" chunk")).otherwise(F.lit(" line")))
        .alias("message"),
        F.when(is_chunk, F.substring("text", 1, L.PREVIEW_CHARS))
         .otherwise(strip_trailing_newlines("text")).alias("text"),
        F.when(is_chunk, F.lit(None).cast("bigint")).otherwise(F.col("line_count")).alias("line_count"),
        F.when(is_chunk, F.octet_length("payload").cast("bigint")).alias("bytes"))


def events_for(records: DataFrame) -> DataFrame:
    """Events of valid records (already decoded, each (run_id, seq) once) with running line counts."""
    numbered = L.log_line_numbers(records).select("run_id", "seq", "line_count")
    return event_rows(records.join(numbered, ["run_id", "seq"]))


def log_events_stream(records_stream: DataFrame, out_root: str, checkpoint: str,
                      block: int = L.SEQ_BLOCK) -> None:
    """Turn captured records into events and raw per-run text logs as they arrive.

    The record table, the events and the raw texts are partitioned by a hash of
    the run and by ``seq`` block.  Each batch: records of unknown streams go to
    the quarantine; new valid records (by (run_id, seq)) are appended to the
    record table.  Then, in each group of runs with new records, only the blocks
    from the earliest new record onwards are recomputed: their line-count totals
    are written anew under the batch's id, and their events (line numbers
    continue from the totals of earlier blocks) and their raw text pieces
    replace those blocks' partitions.  Records that arrive late or twice still
    get line counts in ``seq`` order, and runs that keep growing cost only the
    newest blocks of their groups per batch.
    """
    rec_path, tot_path = f"{out_root}/records", f"{out_root}/block_totals"
    blocks = ("bucket", "blk")
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(BUCKETS))

    def placed(df: DataFrame) -> DataFrame:
        """Rows by partition: small ones share a task and a large one is split over several."""
        return df.withColumn("bucket", bucket).hint("rebalance", *map(F.col, blocks))

    def overwrite(df: DataFrame, path: str) -> None:
        (placed(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*blocks).parquet(path))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            write_batch(L.invalid_records(batch), f"{out_root}/quarantine", batch_id)
            arrived = (batch.where(F.col("stream_name").isin(*L.STREAMS))
                       .withColumn("blk", F.floor(F.col("seq") / F.lit(block))).withColumn("new", F.lit(True)))
            # Affected blocks come from the batch itself, never from the records new to the table:
            # after the append none would be new.  There is at most one row for each bucket.
            start = arrived.groupBy(bucket.alias("bucket")).agg(F.min("blk").alias("from_blk")).collect()
            if not start:
                return
            if path_exists(spark, rec_path):
                # Only folders of affected blocks are read.  Their files are listed here, before the append.
                affected = reduce(or_, [(F.col("bucket") == r.bucket) & (F.col("blk") >= r.from_blk) for r in start])
                arrived = arrived.unionByName(spark.read.schema(RECORD_SCHEMA).parquet(rec_path).where(affected)
                                              .drop("bucket").withColumn("new", F.lit(False)))
            # All work on a block happens where its records lie, so they move once.  A stored record wins over its copies.
            rest = [c for c in arrived.columns if c not in ("run_id", "blk", "seq", "new")]
            recs = (arrived.repartition("run_id", "blk").groupBy("run_id", "blk", "seq")
                    .agg(F.min_by(F.struct(*rest), "new").alias("record"), F.min("new").alias("new"))
                    .select("run_id", "blk", "seq", "record.*", "new").sortWithinPartitions("run_id", "blk", "seq")
                    .withColumn("text", decode_utf8("payload"))
                    .withColumn("increment", line_increment(F.col("is_chunk"), F.col("text")))).persist()
            try:
                placed(recs.where("new").drop("new", "text", "increment")).write.mode("append").partitionBy(*blocks).parquet(rec_path)
                decoded = recs.where("blk IS NOT NULL")
                totals = decoded.groupBy("run_id", "stream_name", "blk").agg(F.sum("increment").alias("total"))
                write_batch(totals, tot_path, batch_id)
                all_totals = latest_per_key(spark, tot_path, ["run_id", "stream_name", "blk"], TOTALS_SCHEMA)
                offset = F.coalesce(F.sum("total").over(
                    Window.partitionBy("run_id", "stream_name").orderBy("blk")
                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                # One row for each block, as the records are dealt out.
                offsets = (all_totals.withColumn("offset", offset).groupBy("run_id", "blk")
                           .agg(F.map_from_entries(F.collect_list(F.struct("stream_name", "offset"))).alias("offsets")))
                # Both streams are counted in the order in which the records are kept, so they aren't sorted again.
                in_order = Window.partitionBy("run_id", "blk").orderBy("seq")
                of = {name: F.when(F.col("stream_name") == name, F.col("increment")) for name in L.STREAMS}
                within = F.coalesce(*[F.when(F.col("stream_name") == name, F.sum(own).over(in_order)) for name, own in of.items()])
                numbered = (decoded.withColumn("within", within).join(offsets, ["run_id", "blk"])
                            .withColumn("line_count", (F.col("offsets")[F.col("stream_name")] + F.col("within")).cast("bigint")))
                overwrite(event_rows(numbered).withColumn("blk", F.floor(F.col("seq") / F.lit(block))),
                          f"{out_root}/events")
                overwrite(L.block_texts(decoded), f"{out_root}/raw_logs")
            finally:
                recs.unpersist()
        finally:
            batch.unpersist()

    run_to_completion(records_stream.writeStream.foreachBatch(sink), checkpoint)


def read_raw_logs(spark: SparkSession, out_root: str) -> DataFrame:
    """Each run's console, stdout and stderr texts, joined from their block pieces in order."""
    pieces = spark.read.schema(RAW_LOG_SCHEMA).parquet(f"{out_root}/raw_logs")

    def join_blocks(field):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("blk", field))),
                                        lambda p: p[field]), "")
    return pieces.groupBy("run_id").agg(*[join_blocks(c).alias(c) for c in ("console", "stdout_text", "stderr_text")])


def read_log_events(spark: SparkSession, out_root: str) -> DataFrame:
    path = f"{out_root}/events"
    if not path_exists(spark, path):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return (spark.read.schema(EVENT_SCHEMA + ", blk bigint").parquet(path)
            .select(*[f.split(" ")[0] for f in EVENT_SCHEMA.split(", ")]))
