"""Run archives: artifact index, missing files and upload tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The six files every run writes, in artifact-index order.
CORE_FILES = ("run_artifacts.json", "console.raw.log", "events.jsonl", "run_metadata.json",
              "stderr.raw.log", "stdout.raw.log")
# Factor files listed after the core files, only when present.
FACTOR_FILES = ("discovered_factors.yaml", "candidate_factors.yaml", "factor_manifest.json")
ARCHIVE_ALLOWLIST = ("run_metadata.json", "run_artifacts.json", "events.jsonl", "console.raw.log",
                     "stdout.raw.log", "stderr.raw.log", "discovered_factors.yaml", "candidate_factors.yaml",
                     "factor_manifest.json")


def _names(names, offset: int = 0):
    """A literal array of (slot, name) structs, exploded per run row (no join needed)."""
    return F.array(*[F.struct(F.lit(i + 1 + offset).alias("slot"), F.lit(n).alias("name"))
                     for i, n in enumerate(names)])


def upload_results(uploads: DataFrame) -> DataFrame:
    """Result of each file's highest attempt; NULL when unknown."""
    return (uploads.groupBy("run_id", "name")
            .agg(F.max_by("uploaded", "attempt").alias("uploaded")))


def artifact_index(registry: DataFrame, run_files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Each run's artifacts: six core files always, then present factor files, numbered on."""
    listed = run_files.select("run_id", "name").distinct().withColumn("exists", F.lit(True))
    slots = registry.select("run_id", "workspace_dir",
                            F.explode(F.concat(_names(CORE_FILES), _names(FACTOR_FILES, len(CORE_FILES))))
                            .alias("s"))
    rows = (slots.select("run_id", "workspace_dir", "s.slot", "s.name")
            .join(listed, ["run_id", "name"], "left")
            .withColumn("exists", F.coalesce("exists", F.lit(False)))
            .where((F.col("slot") <= len(CORE_FILES)) | F.col("exists")))
    pos = F.row_number().over(Window.partitionBy("run_id").orderBy("slot"))
    kind = (F.when(F.col("slot") > len(CORE_FILES), F.lit("artifact"))
            .when(F.col("name").endswith(".log"), F.lit("log")).otherwise(F.lit("metadata")))
    return (rows.join(upload_results(uploads), ["run_id", "name"], "left")
            .select("run_id", pos.cast("int").alias("position"), "name",
                    F.concat(F.col("workspace_dir"), F.lit("/"), F.col("name")).alias("path"),
                    kind.alias("kind"), "exists", "uploaded"))


def archive_gaps(registry: DataFrame, run_files: DataFrame) -> DataFrame:
    """Which of the six core files each run lacks (a zero-byte file is present)."""
    required = registry.select("run_id", F.explode(_names(CORE_FILES)).alias("s")).select("run_id", "s.name")
    return required.join(run_files.select("run_id", "name"), ["run_id", "name"], "left_anti")


def transfer_tally(uploads: DataFrame) -> DataFrame:
    """Per run: files, their final results and the number of distinct attempts."""
    attempts = uploads.dropDuplicates(["run_id", "name", "attempt"])
    files = upload_results(attempts)
    per_run_files = files.groupBy("run_id").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("uploaded") == F.lit(True)).alias("succeeded"),
        F.count_if(F.col("uploaded") == F.lit(False)).alias("failed"),
        F.count_if(F.col("uploaded").isNull()).alias("unknown"))
    per_run_attempts = attempts.groupBy("run_id").agg(F.count("*").alias("attempts"))
    return (per_run_files.join(per_run_attempts, "run_id")
            .select("run_id", *[F.col(c).cast("bigint") for c in ("files", "succeeded", "failed", "unknown",
                                                                   "attempts")]))


def archivable(run_files: DataFrame) -> DataFrame:
    """Listed allow-listed files, each (run_id, name) once, with their archive path."""
    return (run_files.where(F.col("name").isin(*ARCHIVE_ALLOWLIST))
            .groupBy("run_id", "name").agg(F.max("size_bytes").alias("size_bytes"))
            .select("run_id", "name",
                    F.concat(F.lit("runs/"), F.col("run_id"), F.lit("/"), F.col("name")).alias("archive_path"),
                    F.col("size_bytes").cast("bigint")))
