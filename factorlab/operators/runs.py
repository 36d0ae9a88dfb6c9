"""Run registry, run status and the per-run summary record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab import schemas
from factorlab.functions.text import strip_unicode
from factorlab.functions.times import seconds_between, seconds_rounded_half_up
from factorlab.sources.sinks import append_new

REGISTRY_COLS = ("run_id", "recorded_at", "state", "start_time", "end_time", "return_code", "max_iterations",
                 "chat_model", "embedding_model", "workspace_dir", "log_capture_complete")


def registry_latest(records: DataFrame) -> DataFrame:
    """One current record per run: greatest ``recorded_at``, a finished record beating a started one.

    A ``max_by`` aggregate keyed by run_id: applying records in any order or in
    several batches gives the same table, and repeated records change nothing.
    """
    row = F.struct(*REGISTRY_COLS)
    rank = F.struct("recorded_at", (F.col("state") == "finished").alias("fin"), row.alias("r"))
    return (records.groupBy("run_id").agg(F.max_by(row, rank).alias("cur"))
            .select("cur.*"))


def run_keys(registry: DataFrame) -> DataFrame:
    """Run id and workspace key derived from the UTC start time, and whether both agree."""
    derived = F.date_format("start_time", "yyyy-MM-dd'T'HH-mm-ss'Z'")
    key = F.date_format("start_time", "yyyyMMdd_HHmmss")
    consistent = F.coalesce((derived == F.col("run_id"))
                            & F.col("workspace_dir").endswith(F.concat(F.lit("/"), key)), F.lit(False))
    return registry.select("run_id", derived.alias("derived_id"), key.alias("workspace_key"),
                           consistent.alias("consistent"))


def status_of(return_code, factor_count):
    rc = F.col(return_code) if isinstance(return_code, str) else return_code
    fc = F.col(factor_count) if isinstance(factor_count, str) else factor_count
    return (F.when(rc.isNull(), F.lit(None).cast("string"))
            .when(rc != 0, F.lit("failed"))
            .when(fc == 0, F.lit("no_factors"))
            .otherwise(F.lit("success")))


def failed_runs(registry: DataFrame) -> DataFrame:
    """Runs whose current record has a non-zero return code (status 'failed', whatever their factors)."""
    return registry.where(F.col("return_code").isNotNull() & (F.col("return_code") != 0)).select("run_id")


def with_factor_counts(registry: DataFrame, counts: DataFrame) -> DataFrame:
    return (registry.join(counts, "run_id", "left")
            .withColumn("factor_count", F.coalesce("factor_count", F.lit(0)).cast("bigint")))


def run_status(registry: DataFrame, counts: DataFrame) -> DataFrame:
    """Outcome of each finished run; a failed run keeps its factor count."""
    runs = with_factor_counts(registry.where(F.col("return_code").isNotNull()), counts)
    return runs.select("run_id", "return_code", "factor_count",
                       status_of("return_code", "factor_count").alias("status"))


def run_summary(registry: DataFrame, counts: DataFrame, log_counts: DataFrame) -> DataFrame:
    """The 21-field summary of every run."""
    runs = with_factor_counts(registry, counts).join(log_counts, "run_id", "left")
    ws = F.col("workspace_dir")
    return runs.select(
        "run_id", "start_time", "end_time",
        seconds_rounded_half_up("start_time", "end_time").alias("duration_seconds"),
        status_of("return_code", "factor_count").alias("status"),
        "return_code", "max_iterations", "chat_model", "embedding_model",
        F.col("factor_count").alias("factors_discovered"),
        F.when(F.col("factor_count") > 0, F.concat(ws, F.lit("/discovered_factors.yaml"))).alias("factors_path"),
        "workspace_dir", ws.alias("archive_dir"),
        F.concat(ws, F.lit("/events.jsonl")).alias("events_path"),
        F.concat(ws, F.lit("/console.raw.log")).alias("console_log_path"),
        F.concat(ws, F.lit("/stdout.raw.log")).alias("stdout_log_path"),
        F.concat(ws, F.lit("/stderr.raw.log")).alias("stderr_log_path"),
        F.coalesce("stdout_line_count", F.lit(0)).cast("bigint").alias("stdout_line_count"),
        F.coalesce("stderr_line_count", F.lit(0)).cast("bigint").alias("stderr_line_count"),
        F.coalesce("stderr_nonempty", F.lit(False)).alias("stderr_nonempty"),
        "log_capture_complete")


def model_outcomes(registry: DataFrame, counts: DataFrame) -> DataFrame:
    """Outcome counts and mean duration of runs per normalised chat model name."""
    runs = with_factor_counts(registry, counts)
    status = status_of("return_code", "factor_count")
    model = F.lower(strip_unicode("chat_model"))
    return (runs.select(model.alias("model"), status.alias("status"),
                        F.when(F.col("end_time").isNotNull(),
                               seconds_between("start_time", "end_time")).alias("dur"))
            .groupBy("model")
            .agg(F.count("*").cast("bigint").alias("runs"),
                 F.count_if(F.col("status").isNull()).cast("bigint").alias("unfinished"),
                 F.count_if(F.col("status") == "failed").cast("bigint").alias("failed"),
                 F.count_if(F.col("status") == "no_factors").cast("bigint").alias("no_factors"),
                 F.count_if(F.col("status") == "success").cast("bigint").alias("success"),
                 F.avg("dur").alias("mean_duration_seconds")))


def latest_run(registry: DataFrame, counts: DataFrame) -> DataFrame:
    """The newest finished run, and the newest one with factors whatever its status."""
    runs = with_factor_counts(registry.where(F.col("end_time").isNotNull()), counts)
    row = F.struct("run_id", "end_time", "factor_count")
    order = F.struct("end_time", "run_id")
    latest = runs.agg(F.max_by(row, order).alias("r")).select(F.lit("latest").alias("pick"), "r.*")
    with_f = (runs.where(F.col("factor_count") > 0).agg(F.max_by(row, order).alias("r"))
              .select(F.lit("latest_with_factors").alias("pick"), "r.*"))
    return latest.unionByName(with_f).where(F.col("run_id").isNotNull())


def merge_registry(records: DataFrame, table_path: str) -> DataFrame:
    """Upsert registry records into the run table at ``table_path`` and return its current rows.

    The table keeps every distinct record it was given (new records are
    appended only if not already present), and the current row per run is the
    ``registry_latest`` reduction of them.  Applying records in any order or in
    several batches gives the same table; applying a batch twice, or again
    after a stop, changes nothing.
    """
    spark = records.sparkSession
    append_new(records.select(*REGISTRY_COLS).distinct(), table_path, list(REGISTRY_COLS),
               schema=schemas.RUN_LAUNCHES)
    return registry_latest(spark.read.schema(schemas.RUN_LAUNCHES).parquet(table_path))
