"""Contents of the runs' log files, and outcomes appended to their event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab import schemas
from factorlab.functions.text import newline_count
from factorlab.operators import logs as L
from factorlab.operators.sizing import broadcast_bounded
from factorlab.session import checkpoint_root, path_exists
from factorlab.sources.events import event_line, event_scan
from factorlab.sources.sinks import append_new

RAW_LOGS = {"console.raw.log": "console", "stdout.raw.log": "stdout_text", "stderr.raw.log": "stderr_text"}
EVENT_LOG = "events.jsonl"
PIECES = "run_id string, name string, piece bigint, content string"
OUTCOMES = ("archive_upload_completed", "archive_upload_failed")


def log_pieces(registry: DataFrame, valid: DataFrame, lines: DataFrame, block: int = L.SEQ_BLOCK) -> DataFrame:
    """The four log files of every registered run in pieces: (run_id, name, piece, content).

    Joined in the order of ``piece``, the contents are the file.  A piece holds the records of one block of ``seq`` or
    ``line_no``, so many tasks build a long file.  A file without content has one empty piece.
    """
    runs = registry.select("run_id", F.concat("workspace_dir", F.lit(f"/{EVENT_LOG}")).alias("path"))
    known = broadcast_bounded(runs, runs.count())
    texts = L.block_texts(valid.join(known.select("run_id"), "run_id", "left_semi")
                          .withColumn("blk", F.floor(F.col("seq") / F.lit(block))))
    raw = texts.select("run_id", F.col("blk").alias("piece"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(column).alias("content")) for name, column in RAW_LOGS.items()])))
    written = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda r: F.concat(r["line"], F.lit("\n")))
    events = (lines.dropDuplicates(["path", "line_no"]).join(known, "path")
              .groupBy("run_id", F.floor(F.col("line_no") / F.lit(block)).alias("piece"))
              .agg(F.array_join(written, "").alias("content")).withColumn("name", F.lit(EVENT_LOG)))
    full = raw.unionByName(events).where(F.col("content") != "")
    # An empty piece before all others stands for the file itself, so that files without content have one too.
    files = runs.select("run_id", F.explode(F.array(*map(F.lit, [*RAW_LOGS, EVENT_LOG]))).alias("name"),
                        F.lit(-1).cast("bigint").alias("piece"), F.lit("").alias("content"))
    return full.unionByName(files).select("run_id", "name", "piece", "content")


def archive_logs(pieces: DataFrame, archive: str) -> DataFrame:
    """Store the files of ``pieces`` that the table at ``archive`` doesn't hold yet; an archived file is never changed.

    Returns one row per archived file: run_id, name, archive_path, size_bytes and newlines.  All pieces of a job appear
    together when it ends, so a stopped job leaves no half-written file.
    """
    append_new(pieces, archive, ["run_id", "name"], partition_by=("run_id",), schema=PIECES)
    stored = pieces.sparkSession.read.schema(PIECES).parquet(archive)
    return stored.groupBy("run_id", "name").agg(
        F.first(F.concat(F.lit("runs/"), "run_id", F.lit("/"), "name")).alias("archive_path"),
        F.sum(F.octet_length("content")).cast("bigint").alias("size_bytes"),
        F.sum(newline_count("content")).cast("bigint").alias("newlines"))


def upload_outcomes(uploads: DataFrame, registry: DataFrame) -> DataFrame:
    """One event for each registered run with uploads: whether the last attempt of every file succeeded."""
    last = uploads.groupBy("run_id", "name").agg(F.max_by("uploaded", F.struct("attempt", "attempted_at")).alias("uploaded"),
                                                 F.max("attempted_at").alias("ts"))
    runs = last.groupBy("run_id").agg(F.min(F.coalesce("uploaded", F.lit(False))).alias("done"), F.max("ts").alias("ts"))
    pick = lambda yes, no: F.when(F.col("done"), F.lit(yes)).otherwise(F.lit(no))
    return runs.join(registry.select("run_id", "workspace_dir"), "run_id").select(
        F.concat("workspace_dir", F.lit(f"/{EVENT_LOG}")).alias("path"), "ts", pick("INFO", "ERROR").alias("level"),
        pick(*OUTCOMES).alias("event"), "run_id", "workspace_dir", F.lit("upload").alias("step"),
        pick("Archive upload completed", "Archive upload failed").alias("message"), F.lit("{}").alias("data"))


def append_outcomes(lines: DataFrame, log: str, outcomes: DataFrame) -> DataFrame:
    """Append to the event logs the ``outcomes`` of runs that have none there yet; returns the events it appended.

    The logs are ``lines`` (path, line_no, line) and what earlier calls appended to the table ``log``, which has the same
    columns.  Each event becomes a line of its own after its file's last one, complete or not; no line is changed.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    so_far = read_log(lines, log)
    told = event_scan(so_far)[0].where(F.col("event").isin(*OUTCOMES)).select("run_id").distinct()
    fresh = outcomes.join(told, "run_id", "left_anti").checkpoint()
    ends = so_far.groupBy("path").agg(F.max("line_no").alias("last"))
    (fresh.join(ends, "path", "left")
     .select("path", (F.coalesce("last", F.lit(0)) + F.row_number().over(L.Window.partitionBy("path").orderBy("run_id"))).alias("line_no"),
             event_line().alias("line"))
     .write.mode("append").parquet(log))
    return fresh


def read_log(lines: DataFrame, log: str) -> DataFrame:
    """The lines of all event logs, appended ones included."""
    if not path_exists(lines.sparkSession, log):
        return lines
    return lines.unionByName(lines.sparkSession.read.schema(schemas.EVENT_LINES).parquet(log))
