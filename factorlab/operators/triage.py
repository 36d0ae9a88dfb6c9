"""Reports for finding out what went wrong in a run: one line per run for triage, and silences in its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.functions.times import seconds_between
from factorlab.operators.events import step_timeline
from factorlab.operators.runs import status_of, with_factor_counts


def run_stalls(records: DataFrame, registry: DataFrame, min_seconds: float = 120) -> DataFrame:
    """Silences of at least ``min_seconds`` in the captured output of each run, both streams together.

    Returns run_id, seq and step of the last record before the silence, silent_from, resumed_at and silent_seconds.
    The last record of a run that ``registry`` lists without an end has a row too, with no resumption.

    Time is cut into spans of ``min_seconds``.  A record before a silence is the last of its span and the one after
    it the first of a later span, so only those two are kept of each span: they are found before the shuffle, and
    copies of records or a run that holds most of the output cost nothing more.
    """
    width = round(min_seconds * 1_000_000)
    if width < 1:
        raise ValueError("min_seconds must be above 0")
    at = F.unix_micros("ts")
    spans = (records.groupBy("run_id", (at - F.pmod(at, F.lit(width))).alias("span"))
             .agg(F.min("ts").alias("first_ts"), F.max(F.struct("ts", "seq", "step")).alias("last")))
    unfinished = registry.filter("end_time IS NULL").select("run_id", F.lit(True).alias("unfinished"))
    silences = (spans.withColumn("resumed_at", F.lead("first_ts").over(Window.partitionBy("run_id").orderBy("span")))
                .select("run_id", "last.seq", "last.step", F.col("last.ts").alias("silent_from"), "resumed_at")
                .filter(F.col("resumed_at").isNull() | (F.unix_micros("resumed_at") - F.unix_micros("silent_from") >= width)))
    return (silences.join(unfinished, "run_id", "left").filter("resumed_at IS NOT NULL OR unfinished")
            .select("run_id", "seq", "step", "silent_from", "resumed_at",
                    seconds_between("silent_from", "resumed_at").alias("silent_seconds")))


def run_diagnosis(registry: DataFrame, factor_counts: DataFrame, log_counts: DataFrame, stderr_lines: DataFrame,
                  events: DataFrame, gaps: DataFrame) -> DataFrame:
    """One row for each run of ``registry``, in the order in which operators look: status, stderr, failed step, last
    event, last error and number of missing archive files.

    ``failed_step`` is the step that failed first, the run as a whole aside; ``last_event`` leaves out captured output;
    ``last_error`` is the last stderr line that isn't blank, as it was written.  Copies of events change nothing.
    """
    told = (events.filter(~F.col("event").rlike(r"_(line|chunk)\z"))
            .select("run_id", "step", "event", "ts", "line_no", "path").checkpoint())
    failed = (step_timeline(told).filter("outcome = 'failed' AND step <> 'run'").groupBy("run_id")
              .agg(F.min_by("step", F.struct("ended_at", "step")).alias("failed_step")))
    last = told.groupBy("run_id").agg(F.max_by("event", F.struct("ts", "line_no", "path")).alias("last_event"))
    errors = (stderr_lines.filter(F.btrim("line", F.lit(" \t\r")) != "").groupBy("run_id")
              .agg(F.max_by("line", "line_number").alias("last_error")))
    missing = gaps.groupBy("run_id").agg(F.count(F.lit(1)).alias("missing_files"))
    runs = with_factor_counts(registry, factor_counts)
    for facts in (log_counts, failed, last, errors, missing):
        runs = runs.join(facts, "run_id", "left")
    return runs.select(
        "run_id", F.coalesce(status_of("return_code", "factor_count"), F.lit("unfinished")).alias("status"),
        F.coalesce("stderr_line_count", F.lit(0)).cast("long").alias("stderr_line_count"),
        F.coalesce("stderr_nonempty", F.lit(False)).alias("stderr_nonempty"), "failed_step", "last_event", "last_error",
        F.coalesce("missing_files", F.lit(0)).cast("long").alias("missing_files"))
