"""Round trips through the file readers and the event-log appender."""

import os

from pyspark.sql import functions as F

from factorlab.sources.events import append_events, event_scan
from factorlab.sources.files import read_panel_fields, read_workspace_files
from factorlab.sources.panel_store import write_panel
from factorlab.plans.panel import clean
from factorlab.plans.runs import event_scan as scan_job
from tests.compare import rows_equal, spark_rows
from tests.conftest import data_dir


def test_event_append_round_trip(spark, scratch):
    events = scan_job(spark, data_dir("sf0.01"))
    append_events(events, f"{scratch}/ev")
    lines = (spark.read.text(f"{scratch}/ev").withColumnRenamed("value", "line")
             .withColumn("path", F.lit("x")).withColumn("line_no", F.monotonically_increasing_id()))
    back, quarantine = event_scan(lines)
    assert quarantine.count() == 0
    cols = ["ts", "level", "event", "run_id", "workspace_dir", "step", "message"]
    assert rows_equal(spark_rows(back, cols), spark_rows(events, cols))[0]
    data_back = sorted(r[0] for r in spark_rows(back, ["data"]))
    import json
    assert [json.loads(x) for x in data_back] == [json.loads(x) for x in sorted(r[0] for r in spark_rows(events, ["data"]))]


def test_panel_field_reader_prunes_years(spark, scratch):
    panel = clean(spark, data_dir("sf0.01"))
    write_panel(panel, f"{scratch}/p", "full")
    got = read_panel_fields(spark, f"{scratch}/p", ("close",), instruments=["BJ000002"], start="2024-01-01",
                            end="2024-12-31")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    want = panel.where((F.col("instrument") == "BJ000002") & F.col("datetime").between("2024-01-01", "2024-12-31"))
    assert rows_equal(spark_rows(got), spark_rows(want.select("instrument", "datetime", "close")))[0]


def test_workspace_directory_reader(spark, scratch):
    root = os.path.join(scratch, "workspaces", "run1", "loop")
    os.makedirs(root)
    with open(os.path.join(root, "f.py"), "w") as fh:
        fh.write('expr = "Ref($close, 1)"\n')
    with open(os.path.join(root, "s.json"), "w") as fh:
        fh.write('{"name": "A"}')
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("x")
    rows = read_workspace_files(spark, os.path.join(scratch, "workspaces")).collect()
    assert sorted((r.run_id, os.path.basename(r.path)) for r in rows) == [("run1", "f.py"), ("run1", "s.json")]


def test_event_line_validity_rules(spark):
    # Event lines made up for the test: valid, odd payloads and invalid shapes.
    lines = [
        '{"ts": "2026-01-01T00:00:00Z", "level": "INFO", "event": "a_started", "run_id": "r", "data": {"b": 1, "a": 2}}',
        '{"ts": "2026-01-01T00:00:00.5Z", "level": "INFO", "event": "a", "run_id": "r", "data": "{not object"}',
        '{"ts": "2026-01-01T00:00:00.123456Z", "level": "INFO", "event": "a", "run_id": "r", "message": 5}',
        '{"ts": "2026-01-01T00:00:00", "level": "INFO", "event": "a", "run_id": "r"}',
        '{"ts": "2026-01-01T00:00:00Z", "level": "", "event": "a", "run_id": "r"}',
        'xx{"ts": "2026-01-01T00:00:00Z", "level": "INFO", "event": "a", "run_id": "r"}',
        '[1, 2]',
        '   ',
        '{"ts": "2026-01-01T00:00:00Z", "level": "INFO", "event": "a", "run_id": "r", "data": null} trailing',
    ]
    df = spark.createDataFrame([("p", i + 1, x) for i, x in enumerate(lines)], "path string, line_no bigint, line string")
    events, quarantine = event_scan(df)
    got = {r.line_no: (r.data, r.message, str(r.ts)) for r in events.collect()}
    assert got == {1: ('{"b":1,"a":2}', None, "2026-01-01 00:00:00"),
                   2: ("{}", None, "2026-01-01 00:00:00.500000"),
                   3: ("{}", None, "2026-01-01 00:00:00.123456")}
    assert sorted(r.line_no for r in quarantine.collect()) == [4, 5, 6, 7, 9]


def test_single_object_check(spark):
    from factorlab.sources.events import single_json_object
    # Lines made up for the test, shallow and deep, with and without trailing text.
    cases = {'{"a": 1}': True, '{"a": {"b": [1, 2]}, "c": "}{"}': True, '{"a": {"b": {"c": {"d": 1}}}}': True,
             '{"a": 1} x': False, '{"a": 1} {"b": 2}': False, '{"a": 1}}': False, '{"a": {"b": {"c": 1}}} []': False,
             '{"a": "x\\\\"} "}': False, '  {"a": [1, {"b": 2}]}  ': True}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.ok for r in df.select("line", single_json_object(F.col("line"), F.try_parse_json("line"))
                                           .alias("ok")).collect()}
    assert got == cases


def test_single_object_check_on_long_escaped_and_wide_lines(spark):
    from factorlab.sources.events import single_json_object
    # Made-up lines: a message of 200k escape sequences, and an object with 50k array members.
    escaped = '{"message": "' + '\\n\\"' * 100_000 + '"}'
    wide = '{' + ','.join(f'"k{i}": [{i}]' for i in range(50_000)) + '}'
    cases = {escaped: True, escaped + ' x': False, wide: True, wide + ' {}': False,
             '{"a": "\\\\"}': True, '{"a": "\\\\\\"}"}': True, '{"a": "\\\\"} "}': False,
             '{"a": "\\\\\\"} {"}': True, '{"a": "\\\\"} {"}': False, '{"a": "\\\\\\\\"}': True,
             '{"a": "\\u005c"}': True, '{"a": "\\u005c"} {}': False}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.ok for r in df.select("line", single_json_object(F.col("line"), F.try_parse_json("line"))
                                           .alias("ok")).collect()}
    assert got == cases


def test_event_fields_are_taken_from_each_line_once(spark):
    from factorlab.sources.events import EVENT_RECORD_COLS, parse_event_lines
    lines = spark.createDataFrame([("/p", 1, "{}")], "path string, line_no long, line string")
    plan = parse_event_lines(lines, dedup=False)._jdf.queryExecution().optimizedPlan().toString()
    # Once for its type and once for its text.
    assert {name: plan.count(f"$.{name},") for name in EVENT_RECORD_COLS} == dict.fromkeys(EVENT_RECORD_COLS, 2)


def test_blank_event_lines_and_odd_times(spark):
    from datetime import datetime

    from factorlab.sources.events import parse_event_lines
    times = {"2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59), "2024-01-01T00:00:00.12Z": datetime(2024, 1, 1, 0, 0, 0, 120000),
             "2023-02-29T00:00:00Z": None, "2024-01-01T24:00:00Z": None, "2024-01-01T00:00:60Z": None, "2024-01-01T00:00:00.1234567Z": None,
             "2024-01-01T00:00:00": None, "2024-01-01T00:00:00+00:00": None, "2024-01-01 00:00:00Z": None, "2024-01-01T00:00:00.Z": None, "": None}
    texts = [f'{{"ts": "{t}", "level": "INFO", "event": "e", "run_id": "r"}}' for t in times]
    blank = [None, "", " \t\r\n", "\u00a0\u2003\u0085"]
    lines = spark.createDataFrame([("/p", k, x) for k, x in enumerate([*texts, *blank, "\u200b", " x "])], "path string, line_no long, line string")
    rows = sorted(parse_event_lines(lines, dedup=False).selectExpr("line_no", "reason", "CAST(ts AS string) AS ts").collect())
    assert [tuple(r) for r in rows[:len(times)]] == [
        (k, None if t else "bad_ts", str(t).rstrip("0") if t and t.microsecond else t and str(t)) for k, t in enumerate(times.values())]
    assert [(r.line_no, r.reason) for r in rows[len(times):]] == [(len(times) + len(blank), "not_json"), (len(times) + len(blank) + 1, "not_json")]
