"""Streaming jobs run over a table folder until everything available is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.session import work_dir
from factorlab.streaming import events as SE
from factorlab.streaming import logs as SL
from factorlab.streaming.common import table_stream


def stream_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "stream_event_ingest")
    SE.event_ingest(table_stream(spark, root, "event_lines"), out, f"{out}/_checkpoint")
    return SE.read_events(spark, out)


def stream_step_timeline(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "stream_step_timeline")
    SE.step_timeline_stream(table_stream(spark, root, "event_lines"), out, f"{out}/_checkpoint")
    return SE.read_timeline(spark, out)


def stream_log_counts(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "stream_log_counts")
    SL.log_counts_stream(table_stream(spark, root, "log_records"), out, f"{out}/_checkpoint")
    return SL.read_counts(spark, out)


def stream_log_events(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "stream_log_events")
    SL.log_events_stream(table_stream(spark, root, "log_records"), out, f"{out}/_checkpoint")
    return SL.read_log_events(spark, out)
