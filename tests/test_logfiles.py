"""Archived log files and appended outcomes, against plain-Python versions."""

import json

import pytest

from factorlab.operators import logfiles as LF
from factorlab.operators.runs import registry_latest
from factorlab.plans import runs
from factorlab.sources.events import event_scan, write_scan
from factorlab.sources.sinks import JSON_TIME, write_run_records
from factorlab.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_a_truncated_line_stays(spark, scratch):
    lines = spark.createDataFrame([("w/events.jsonl", 7, '{"ts": "2026-')], "path string, line_no bigint, line string")
    outcome = spark.createDataFrame([("w/events.jsonl", "r", "w", "failed", "{}")], "path string, run_id string, workspace_dir string, message string, data string") \
        .selectExpr("path", "timestamp'2026-01-02 03:04:05' ts", "'ERROR' level", "'archive_upload_failed' event", "run_id", "workspace_dir", "'upload' step", "message", "data")
    LF.append_outcomes(lines, f"{scratch}/lines", outcome)
    rows = LF.read_log(lines, f"{scratch}/lines").orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [7, 8] and rows[0].line == '{"ts": "2026-'
    assert list(json.loads(rows[1].line)) == ["ts", "level", "event", "run_id", "workspace_dir", "step", "message", "data"]


def test_written_tables_are_read_back(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "event_lines")
    for stored, computed in zip(write_scan(lines, f"{scratch}/scan"), event_scan(lines)):
        assert stored.columns == computed.columns
        assert sorted(spark_rows(stored), key=repr) == sorted(spark_rows(computed), key=repr)


def test_run_records_are_stored(spark, scratch):
    summary = runs.summaries(spark, data_dir("odd"))
    want = sorted(spark_rows(summary), key=repr)
    for _ in range(2):
        assert sorted(spark_rows(write_run_records(summary, scratch)), key=repr) == want
        records = spark.read.schema(summary.schema).json(f"{scratch}/runs", timestampFormat=JSON_TIME)
        assert sorted(spark_rows(records, summary.columns), key=repr) == want
