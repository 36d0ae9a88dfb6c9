"""Archive, latest pointers, registry upserts and snapshot sync: idempotence and whole replacement."""

import json

from pyspark.sql import functions as F

from factorlab.operators import archive as A
from factorlab.operators import runs as R
from factorlab.operators.snapshots import manifest_times, snapshot_freshness
from factorlab.plans import publish, sync
from factorlab.session import read_text_file
from factorlab.sources.tables import read_table
from tests.compare import duck, duck_rows, rows_equal, spark_rows
from tests.conftest import data_dir


def test_archive_appends_only_new_files(spark, scratch):
    folder = data_dir("odd")
    files = read_table(spark, folder, "run_files")
    first = sorted(spark_rows(publish.archive_job(spark, files, f"{scratch}/a")))
    expected = duck_rows(duck(folder), """
        SELECT DISTINCT run_id, name, 'runs/' || run_id || '/' || name AS archive_path, max(size_bytes)
        OVER (PARTITION BY run_id, name) AS size_bytes FROM run_files WHERE name IN ('run_metadata.json',
        'run_artifacts.json', 'events.jsonl', 'console.raw.log', 'stdout.raw.log', 'stderr.raw.log',
        'discovered_factors.yaml', 'candidate_factors.yaml', 'factor_manifest.json')""",
        ["run_id", "name", "archive_path", "size_bytes"])
    assert rows_equal(first, expected)[0]
    n_files = len(spark.read.parquet(f"{scratch}/a").inputFiles())
    again = sorted(spark_rows(publish.archive_job(spark, files, f"{scratch}/a")))
    assert again == first
    assert len(spark.read.parquet(f"{scratch}/a").inputFiles()) <= n_files + 8
    # A changed listing never rewrites an archived file.
    bigger = files.withColumn("size_bytes", F.col("size_bytes") + 1)
    assert sorted(spark_rows(publish.archive_job(spark, bigger, f"{scratch}/a"))) == first


def test_upload_job_is_repeatable(spark, scratch):
    folder = data_dir("sf0.01")
    import os
    first = sorted(spark_rows(publish.upload_job(spark, folder, scratch)))
    tally = sorted(spark_rows(spark.read.parquet(f"{scratch}/transfer_tally")))
    pointer = read_text_file(spark, f"{scratch}/latest/_CURRENT")
    versions = sorted(os.listdir(f"{scratch}/latest/catalog"))
    second = sorted(spark_rows(publish.upload_job(spark, folder, scratch)))
    assert first == second
    assert read_text_file(spark, f"{scratch}/latest/_CURRENT") == pointer
    assert sorted(os.listdir(f"{scratch}/latest/catalog")) == versions
    assert tally == sorted(spark_rows(spark.read.parquet(f"{scratch}/transfer_tally")))


def test_registry_merge_is_order_and_batch_independent(spark, scratch):
    folder = data_dir("odd")
    records = read_table(spark, folder, "run_launches")
    whole = sorted(spark_rows(R.registry_latest(records)))
    a, b = records.randomSplit([0.5, 0.5], seed=3)
    R.merge_registry(b, f"{scratch}/reg")
    R.merge_registry(a, f"{scratch}/reg")
    again = sorted(spark_rows(R.merge_registry(a, f"{scratch}/reg")))
    assert again == whole
    assert spark.read.parquet(f"{scratch}/reg").count() == records.distinct().count()


def test_freshness_rules(spark):
    rows = [("forced_free", "remote", "2026-02-10T09:00:25Z"), ("forced_free", "local", "2026-02-10T09:00:24.617451Z"),
            ("offset", "remote", "2026-02-10T17:00:24+08:00"), ("offset", "local", "2026-02-10T09:00:24"),
            ("no_remote", "local", "2026-02-10T09:00:24"), ("no_local", "remote", None),
            ("remote_missing", "remote", "  "), ("remote_missing", "local", "bad"),
            ("local_missing", "remote", "unknown"), ("local_missing", "local", "\n"),
            ("bad", "remote", "20260210T090024"), ("bad", "local", "2026-02-10 09:00"),
            ("space", "remote", " 2026-02-10 09:00:01 \n"), ("space", "local", "2026-02-10T09:00")]
    m = spark.createDataFrame([(a, b, c, None, None, None) for a, b, c in rows],
                              "dataset string, side string, exported_at string, symbol_count bigint, "
                              "date_range struct<start:string,end:string>, checked_at timestamp")
    got = {r.dataset: (r.refresh, r.reason) for r in snapshot_freshness(manifest_times(m)).collect()}
    assert got == {"forced_free": (True, "remote_newer"), "offset": (False, "not_newer"),
                   "no_remote": (False, "no_remote"), "no_local": (True, "no_local"),
                   "remote_missing": (False, "remote_time_missing"), "local_missing": (True, "local_time_missing"),
                   "bad": (False, "unparsable"), "space": (True, "remote_newer")}
    forced = {r.reason for r in snapshot_freshness(manifest_times(m), force=True).collect()}
    assert forced == {"forced"}


def test_sync_replaces_whole_datasets_and_converges(spark, scratch):
    ds = "dataset string, side string, exported_at string, symbol_count bigint, " \
         "date_range struct<start:string,end:string>, checked_at timestamp"
    m = spark.createDataFrame([("d1", "remote", "2026-02-11T00:00:00Z", 2, ("2020-01-01", "2020-01-02"), None),
                               ("d1", "local", "2026-02-10T00:00:00Z", 1, None, None),
                               ("d2", "remote", "2026-02-11T00:00:00Z", 1, None, None),
                               ("d2", "local", "2026-02-10T00:00:00Z", 1, None, None),
                               ("d3", "local", "2026-02-10T00:00:00Z", 1, None, None)], ds)
    spark.createDataFrame([("d1", 1, "new"), ("d1", 2, "new")], "dataset string, k int, v string") \
        .write.partitionBy("dataset").parquet(f"{scratch}/remote")
    spark.createDataFrame([("d1", 9, "old"), ("d2", 9, "old"), ("d3", 9, "old")], "dataset string, k int, v string") \
        .write.partitionBy("dataset").parquet(f"{scratch}/local")
    decisions = {r.dataset: r.reason for r in
                 sync.sync_job(spark, m, f"{scratch}/remote", f"{scratch}/local", f"{scratch}/state").collect()}
    assert decisions == {"d1": "remote_newer", "d2": "remote_newer", "d3": "no_remote"}
    local = sorted(spark_rows(spark.read.parquet(f"{scratch}/local").select("dataset", "k", "v")))
    assert local == [("d1", 1, "new"), ("d1", 2, "new"), ("d2", 9, "old"), ("d3", 9, "old")]
    state = sync.current_manifests(spark, f"{scratch}/state")
    again = {r.dataset: r.reason for r in
             sync.sync_job(spark, state, f"{scratch}/remote", f"{scratch}/local", f"{scratch}/state2").collect()}
    assert again["d1"] == "not_newer" and again["d2"] == "remote_newer"
    assert spark.read.parquet(f"{scratch}/state/sync_log").count() == 1


def test_manifest_time_forms(spark):
    rows = ["2026-02-10T09:00", "2026-02-10 09:00:24.5", "2026-02-10T09:00.5", "2026-02-10T09:00:24+05:30",
            "2026-02-10T25:00:00", "2026", "2026-02-10T09:00:24.1234567"]
    m = spark.createDataFrame([("d", f"s{i}", x, None, None, None) for i, x in enumerate(rows)],
                              "dataset string, side string, exported_at string, symbol_count bigint, "
                              "date_range struct<start:string,end:string>, checked_at timestamp")
    got = {r.side: (r.state, None if r.exported_utc is None else str(r.exported_utc))
           for r in manifest_times(m).collect()}
    assert got == {"s0": ("ok", "2026-02-10 09:00:00"), "s1": ("ok", "2026-02-10 09:00:24.500000"),
                   "s2": ("unparsable", None), "s3": ("ok", "2026-02-10 03:30:24"), "s4": ("unparsable", None),
                   "s5": ("unparsable", None), "s6": ("unparsable", None)}


def test_latest_publish_copies_the_companion_files(spark, scratch):
    folder = data_dir("sf0.001")
    publish.upload_job(spark, folder, scratch)
    version = json.loads(read_text_file(spark, f"{scratch}/latest/_CURRENT"))
    files = {r.file: r.value for r in spark.read.text(f"{scratch}/latest/catalog_files/{version['catalog']}", wholetext=True).collect()}
    assert set(files) == {"discovered_factors.yaml", "candidate_factors.yaml", "factor_manifest.json"}
    assert json.loads(files["factor_manifest.json"])["factor_count"] == files["candidate_factors.yaml"].count("- name:")


def test_failed_preparation_does_not_stop_the_archive(spark, scratch, monkeypatch):
    from factorlab.plans import prepare, workflow

    def fail(*_):
        raise RuntimeError("made up for the test")
    monkeypatch.setattr(prepare, "prepare_job", fail)
    report = {r.step: r.status for r in workflow.full_run_job(
        spark, data_dir("sf0.001"), scratch, f"{scratch}/none", f"{scratch}/local").collect()}
    assert report["prepare_data"] == report["run"] == "failed"
    assert report["archive_failed"] == report["upload"] == "ok"


def count_files(folder, ending):
    import os
    return sum(name.endswith(ending) for _, _, names in os.walk(folder) for name in names)


def test_harvest_writes_each_run_in_one_task(spark, scratch):
    """However many tasks find a run's factors, its catalog is one file."""
    files = spark.range(60).selectExpr(
        "concat('/w/', id % 6, '/', id, '.json') AS path", "concat('run-', id % 6) AS run_id", "1L AS length",
        "timestamp'2026-01-01 00:00:00' AS modified_at",
        """CAST(concat('{"name": "f', id, '", "expression": "$close"}') AS BINARY) AS content""")
    launches = read_table(spark, data_dir("sf0.001"), "run_launches").limit(0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = publish.harvest_job(spark, files, launches, scratch).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.run_id, r.position) for r in rows) == [(f"run-{r}", k) for r in range(6) for k in range(1, 11)]
    assert count_files(f"{scratch}/catalog", ".parquet") == 6
    assert count_files(f"{scratch}/files", ".txt") == 18


def test_archive_writes_each_run_in_one_task(spark, scratch):
    files = spark.createDataFrame([(f"run-{r}", name, 1) for r in range(6) for name in A.ARCHIVE_ALLOWLIST],
                                  "run_id string, name string, size_bytes long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = publish.archive_job(spark, files, f"{scratch}/archive").count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert rows == 6 * len(A.ARCHIVE_ALLOWLIST)
    assert count_files(f"{scratch}/archive", ".parquet") == 6


def writing_tasks(folder):
    import os
    return {name.split("-")[1] for _, _, names in os.walk(folder) for name in names if name.startswith("part-")}


def test_archive_is_written_by_many_tasks(spark, scratch):
    """Small files take time, not bytes, so adaptive execution must not leave them to one task."""
    files = spark.range(60).selectExpr("concat('run-', id) AS run_id", "'events.jsonl' AS name", "1L AS size_bytes")
    assert publish.archive_job(spark, files, f"{scratch}/archive").count() == 60
    assert len(writing_tasks(f"{scratch}/archive")) > 2


def test_new_harvest_is_not_read_back(spark, scratch):
    """The table has a folder for each run, so the first harvest returns the rows it wrote, and a later one all stored rows."""
    folder = data_dir("sf0.001")
    files, launches = read_table(spark, folder, "workspace_files"), read_table(spark, folder, "run_launches")
    rows = publish.harvest_job(spark, files, launches, scratch)
    assert rows.inputFiles() == []
    first = sorted(spark_rows(rows))
    assert sorted(spark_rows(publish.stored_catalog(spark, scratch))) == first
    one = first[0][0]
    assert sorted(spark_rows(publish.harvest_job(spark, files.where(F.col("run_id") == one), launches, scratch))) == first


def test_catalog_publish_returns_what_the_files_hold(spark, scratch, monkeypatch):
    monkeypatch.setattr(publish, "work_dir", lambda *_: scratch)
    rows = sorted(map(tuple, publish.catalog_publish(spark, data_dir("sf0.01")).collect()))
    stored = spark.read.schema("value string, run_id string, file string").text(f"{scratch}/files", wholetext=True)
    assert rows == sorted(map(tuple, stored.select("run_id", "file", "value").collect())) and rows
