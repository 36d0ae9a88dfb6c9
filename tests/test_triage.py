"""Triage reports: silences with made-up records, and the per-run report against plain Python."""

from datetime import datetime, timedelta

import pytest

from factorlab.operators import triage
from factorlab.plans import archive, runs
from tests.conftest import data_dir

RECORDS = "run_id string, seq long, ts timestamp, step string"


def test_silences(spark):
    day = datetime(2024, 3, 1, 10)
    at = lambda run, seq, seconds, step="mine": (run, seq, day + timedelta(seconds=seconds), step)
    rows = [at("done", 1, 0), at("done", 2, 119), at("done", 3, 240), at("open", 9, 0, None), at("open", 4, 120), at("open", 5, 120),
            at("open", 6, 239.999999), at("unknown", 1, 0), at("unknown", 2, 7200)]
    known = spark.createDataFrame([("done", day), ("open", None), ("silent", None)], "run_id string, end_time timestamp")
    found = triage.run_stalls(spark.createDataFrame((rows + rows)[::-1], RECORDS).repartition(4), known)
    assert sorted(tuple(r) for r in found.select("run_id", "seq", "step", "silent_seconds").collect()) == [
        ("done", 2, "mine", 121.0), ("open", 6, "mine", None), ("open", 9, None, 120.0), ("unknown", 1, "mine", 7200.0)]
    assert triage.run_stalls(spark.createDataFrame([], RECORDS), known).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_diagnosis(spark, scale):
    folder = data_dir(scale)
    found = {r.run_id: r for r in runs.run_diagnosis(spark, folder).collect()}
    summaries = {r.run_id: r for r in runs.run_summary(spark, folder).collect()}
    assert found.keys() == summaries.keys() and len(found) > 0
    steps, events, missing = {}, {}, {}
    for r in runs.step_timeline(spark, folder).collect():
        if r.outcome == "failed" and r.step not in (None, "run"):
            steps.setdefault(r.run_id, []).append((r.ended_at, r.step.encode()))
    for r in runs.event_scan(spark, folder).collect():
        if not r.event.endswith(("_line", "_chunk")):
            events.setdefault(r.run_id, []).append((r.ts, r.line_no, r.path.encode(), r.event))
    for r in archive.archive_gaps(spark, folder).collect():
        missing[r.run_id] = missing.get(r.run_id, 0) + 1
    texts = {r.run_id: r.stderr_text for r in runs.console_merge(spark, folder).collect()}
    for run, r in found.items():
        s = summaries[run]
        errors = [line for line in (texts.get(run) or "").split("\n") if line.strip(" \t\r")]
        assert (r.status, r.stderr_line_count, r.stderr_nonempty) == (s.status or "unfinished", s.stderr_line_count, s.stderr_nonempty)
        assert r.failed_step == (min(steps[run])[1].decode() if run in steps else None)
        assert r.last_event == (max(events[run])[3] if run in events else None)
        assert r.last_error == (errors[-1] if errors else None)
        assert r.missing_files == missing.get(run, 0)
