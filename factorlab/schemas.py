"""Declared schemas of every input and output table.

Inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


BARS = _s(("instrument", StringType()), ("datetime", DateType()), ("open", DoubleType()),
          ("close", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
          ("volume", DoubleType()), ("adj_factor", DoubleType()))

CALENDAR_DAYS = _s(("trade_date", DateType()))

MEMBERSHIPS = _s(("market", StringType()), ("instrument", StringType()),
                 ("start_date", DateType()), ("end_date", DateType()))

RUN_LAUNCHES = _s(("run_id", StringType()), ("recorded_at", TimestampType()), ("state", StringType()),
                  ("start_time", TimestampType()), ("end_time", TimestampType()),
                  ("return_code", LongType()), ("max_iterations", LongType()),
                  ("chat_model", StringType()), ("embedding_model", StringType()),
                  ("workspace_dir", StringType()), ("log_capture_complete", BooleanType()))

LOG_RECORDS = _s(("run_id", StringType()), ("seq", LongType()), ("ts", TimestampType()),
                 ("step", StringType()), ("stream_name", StringType()), ("is_chunk", BooleanType()),
                 ("payload", BinaryType()))

EVENT_LINES = _s(("path", StringType()), ("line_no", LongType()), ("line", StringType()))

WORKSPACE_FILES = _s(("path", StringType()), ("run_id", StringType()), ("length", LongType()),
                     ("modified_at", TimestampType()), ("content", BinaryType()))

RUN_FILES = _s(("run_id", StringType()), ("name", StringType()), ("path", StringType()),
               ("size_bytes", LongType()), ("modified_at", TimestampType()))

UPLOADS = _s(("run_id", StringType()), ("name", StringType()), ("attempt", LongType()),
             ("attempted_at", TimestampType()), ("uploaded", BooleanType()),
             ("remote_path", StringType()))

DATE_RANGE = _s(("start", StringType()), ("end", StringType()))

MANIFESTS = _s(("dataset", StringType()), ("side", StringType()), ("exported_at", StringType()),
               ("symbol_count", LongType()), ("date_range", DATE_RANGE), ("checked_at", TimestampType()))

TABLES = {
    "bars": BARS,
    "calendar_days": CALENDAR_DAYS,
    "memberships": MEMBERSHIPS,
    "run_launches": RUN_LAUNCHES,
    "log_records": LOG_RECORDS,
    "event_lines": EVENT_LINES,
    "workspace_files": WORKSPACE_FILES,
    "run_files": RUN_FILES,
    "uploads": UPLOADS,
    "manifests": MANIFESTS,
}

# The parsed event record; ``data`` stays JSON text so any payload shape survives.
EVENT = _s(("path", StringType()), ("line_no", LongType()), ("ts", TimestampType()),
           ("level", StringType()), ("event", StringType()), ("run_id", StringType()),
           ("workspace_dir", StringType()), ("step", StringType()), ("message", StringType()),
           ("data", StringType()))

CATALOG = _s(("run_id", StringType()), ("position", IntegerType()), ("name", StringType()),
             ("expression", StringType()), ("ic_mean", DoubleType()), ("ic_ir", DoubleType()),
             ("description", StringType()), ("enabled", BooleanType()))

FACTOR_VALUES = _s(("factor", StringType()), ("instrument", StringType()),
                   ("datetime", DateType()), ("value", DoubleType()))
