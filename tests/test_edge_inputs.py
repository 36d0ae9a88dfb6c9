"""Inputs that are valid but rare; expected values are written by hand."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factorlab.operators import events, scoring
from factorlab.operators.logs import SIGNATURE_PATTERN
from factorlab.plans import runs
from factorlab.plans.sync import refresh_job
from factorlab.sources.events import parse_event_lines
from factorlab.sources.sinks import fingerprint
from factorlab.streaming import events as stream_events
from factorlab.streaming.common import table_stream
from tests.compare import rows_equal, spark_rows
from tests.conftest import data_dir


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    table = pq.read_table(f"{data_dir('odd')}/event_lines.parquet")
    os.makedirs(f"{scratch}/in/event_lines.parquet")
    for k in range(2):
        pq.write_table(table.slice(k * 1000, 1000 if k == 0 else None), f"{scratch}/in/event_lines.parquet/part-{k}.parquet")
    stream_events.step_timeline_stream(table_stream(spark, f"{scratch}/in", "event_lines"), f"{scratch}/out", f"{scratch}/ck")
    ok, message = rows_equal(spark_rows(stream_events.read_timeline(spark, f"{scratch}/out")),
                             spark_rows(runs.step_timeline(spark, data_dir("odd"))))
    assert ok, message


def test_event_lines_with_repeated_keys_and_final_newlines(spark):
    event = {"ts": "2026-01-02T03:04:05Z", "level": "INFO", "event": "run_started", "run_id": "r"}
    line = json.dumps(event)
    lines = [line, line[:-1] + ', "level": "ERROR"}', line.replace('05Z"', '05Z\\n"'), line.replace("started", "started\\n")]
    parsed = parse_event_lines(spark.createDataFrame([("p", k, x) for k, x in enumerate(lines)], "path string, line_no long, line string"))
    assert [(r.reason, r.level) for r in parsed.orderBy("line_no").collect()] == [
        (None, "INFO"), (None, "ERROR"), ("bad_ts", "INFO"), (None, "INFO")]
    assert [r.line_no for r in events.lifecycle(parsed).filter("reason IS NULL").orderBy("line_no").collect()] == [0, 1]


@pytest.mark.parametrize("line, name", [("Exception: x", "Exception"), ("Error", "Error"), ("a.b.Warning: y", "a.b.Warning"),
                                        (".Error: x", ""), ("9Error: x", ""), ("Errors: x", "")])
def test_error_signature(spark, line, name):
    assert spark.range(1).select(F.regexp_extract(F.lit(line), SIGNATURE_PATTERN, 1)).first()[0] == name


def test_sharpe_skips_days_without_spread(spark):
    # The mean of three times 0.1 is not exactly 0.1.
    bars = [(f"S{k}", dt.date(2026, 1, d), 1.0, 1.0 + 0.01 * k * d, 1.0, 1.0, 5.0, 1.0) for k in range(3) for d in (5, 6, 7)]
    panel = spark.createDataFrame(bars, "instrument string, datetime date, open double, close double, high double, low double, "
                                        "volume double, adj_factor double")
    assert scoring.factor_sharpe(panel, {"flat": F.lit(0.1)}).collect() == []


def test_refresh_keeps_dataset_names(spark, scratch):
    payload = spark.createDataFrame([("001", 1), ("001", 2)], "dataset string, x int")
    payload.write.partitionBy("dataset").parquet(f"{scratch}/remote")
    stale = spark.createDataFrame([("001", "newer", True)], "dataset string, reason string, refresh boolean")
    assert [tuple(r) for r in refresh_job(spark, stale, f"{scratch}/remote", f"{scratch}/local").collect()] == [("001", "newer", True, 2)]
    assert [f for f in os.listdir(f"{scratch}/local") if "=" in f] == ["dataset=001"]


def test_fingerprint_tells_pairs_of_copies_apart(spark):
    one, other = (spark.createDataFrame([(x,), (x,)], "v int") for x in (1, 2))
    assert fingerprint(one) != fingerprint(other)
