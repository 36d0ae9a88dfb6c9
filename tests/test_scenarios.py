"""Basic scenarios of the research workflow, restated as table jobs."""

import datetime as dt

from factorlab import schemas
from factorlab.operators import logs as L
from factorlab.operators import runs as R
from factorlab.plans.publish import harvest_job
from factorlab.streaming.logs import events_for

RUN = "2026-03-17T23-15-30Z"
START = dt.datetime(2026, 3, 17, 23, 15, 30)
WS = "/work/workspaces/20260317_231530"


def launches(spark, end=None, rc=None, iterations=8):
    rows = [(RUN, START, "started", START, None, None, iterations, "chat", "embed", WS, False)]
    if end is not None:
        rows.append((RUN, end, "finished", START, end, rc, iterations, "chat", "embed", WS, True))
    return spark.createDataFrame(rows, schemas.RUN_LAUNCHES)


def test_single_source_file_harvest(spark, scratch):
    source = b'"""Ten-day momentum."""\nname = "FX_MOM_10"\nexpr = "$close / Ref($close, 10) - 1"\n'
    files = spark.createDataFrame([(f"{WS}/factor.py", RUN, len(source), START, bytearray(source))],
                                  schemas.WORKSPACE_FILES)
    rows = harvest_job(spark, files, launches(spark), scratch, generated_at="2026-03-17 23:16:00").collect()
    assert [(r.name, r.expression, r.description, r.enabled) for r in rows] == [
        ("FX_MOM_10", "$close / Ref($close, 10) - 1", "Ten-day momentum.", True)]
    texts = {r.file: r.value for r in spark.read.text(f"{scratch}/files", wholetext=True).collect()}
    assert texts["discovered_factors.yaml"] == texts["candidate_factors.yaml"]
    assert 'name: "FX_MOM_10"' in texts["discovered_factors.yaml"]
    manifest = spark.read.json(f"{scratch}/files/run_id={RUN}/file=factor_manifest.json").collect()[0]
    assert (manifest.stage, manifest.factor_count, manifest.max_iterations) == ("candidate", 1, 8)


def test_two_line_run_summary(spark):
    end = START + dt.timedelta(seconds=30)
    recs = spark.createDataFrame(
        [(RUN, 1, START + dt.timedelta(seconds=1), "mine", "stdout", False, bytearray(b"hello\n")),
         (RUN, 2, START + dt.timedelta(seconds=2), "mine", "stderr", False, bytearray(b"warning\n"))],
        schemas.LOG_RECORDS)
    valid = L.valid_records(recs)
    registry = R.registry_latest(launches(spark, end=end, rc=0))
    no_catalog = spark.createDataFrame([], "run_id string, factor_count bigint")
    summary = R.run_summary(registry, no_catalog, L.log_counts(valid)).collect()[0]
    assert (summary.duration_seconds, summary.status, summary.factors_discovered, summary.factors_path) == (
        30.0, "no_factors", 0, None)
    assert (summary.stdout_line_count, summary.stderr_line_count, summary.stderr_nonempty) == (1, 1, True)
    assert summary.stderr_log_path == f"{WS}/stderr.raw.log"
    events = events_for(valid).orderBy("seq").collect()
    assert [(e.event, e.level, e.text, e.line_count) for e in events] == [
        ("miner_stdout_line", "INFO", "hello", 1), ("miner_stderr_line", "ERROR", "warning", 1)]
    text = L.console_merge(valid).collect()[0]
    assert (text.console, text.stdout_text, text.stderr_text) == ("hello\nwarning\n", "hello\n", "warning\n")
