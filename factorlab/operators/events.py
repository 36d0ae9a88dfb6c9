"""Questions answered from the parsed event log: step timelines, capture checks, search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions.times import seconds_between

ENDINGS = ("completed", "failed", "skipped")
# At equal times a failure outranks a completion, which outranks a skip.
ENDING_RANK = {"failed": 3, "completed": 2, "skipped": 1}


def lifecycle(events: DataFrame) -> DataFrame:
    """Lifecycle events only, with their suffix (started / completed / failed / skipped)."""
    suffix = F.regexp_extract("event", r"_(started|completed|failed|skipped)\z", 1)
    return events.withColumn("suffix", suffix).where(F.col("suffix") != "")


def step_timeline(events: DataFrame) -> DataFrame:
    """Start, end, duration and outcome of each (run_id, step)."""
    lc = lifecycle(events)
    rank = F.when(F.col("suffix") == "failed", 3).when(F.col("suffix") == "completed", 2) \
        .when(F.col("suffix") == "skipped", 1)
    ending = F.when(F.col("suffix") != "started", F.struct("ts", rank.alias("rk"), F.col("suffix").alias("out")))
    agg = lc.groupBy("run_id", "step").agg(
        F.min(F.when(F.col("suffix") == "started", F.col("ts"))).alias("started_at"),
        F.max(ending).alias("e"))
    return agg.select("run_id", "step", "started_at", F.col("e.ts").alias("ended_at"),
                      seconds_between("started_at", F.col("e.ts")).alias("duration_seconds"),
                      F.coalesce(F.col("e.out"), F.lit("open")).alias("outcome"))


def captured_output_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("event").rlike(r"_(line|chunk)\z"))


def capture_reconcile(valid_records: DataFrame, parsed_events: DataFrame) -> DataFrame:
    """Per run: captured records, distinct captured-output event lines, and the difference."""
    recs = valid_records.groupBy("run_id").agg(F.count("*").alias("records"))
    evs = (captured_output_events(parsed_events).groupBy("run_id")
           .agg(F.count_distinct("line").alias("events")))
    j = recs.join(evs, "run_id", "full")
    return j.select("run_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events")) \
        .withColumn("difference", F.col("records") - F.col("events"))


def event_search(events: DataFrame, term: str = "timed out") -> DataFrame:
    """Events whose message, or captured line or preview text, contains ``term`` ignoring case."""
    needle = F.lit(term.lower())
    dv = F.try_parse_json("data")

    def text_field(name):
        return F.when(F.schema_of_variant(F.variant_get(dv, f"$.{name}", "variant")) == "STRING",
                      F.variant_get(dv, f"$.{name}", "string"))

    def has(c):
        return F.coalesce(F.contains(F.lower(c), needle), F.lit(False))

    hit = has(F.col("message")) | has(text_field("line")) | has(text_field("preview"))
    return events.where(hit).select("path", "line_no", "run_id", "ts", "event")
