"""Publishing jobs: catalog harvest, run archive, transfer audit and latest pointers."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab import schemas
from factorlab.operators import archive as A
from factorlab.operators import catalog as C
from factorlab.operators import logs as L
from factorlab.operators import runs as R
from factorlab.session import checkpoint_root, path_exists, read_text_file, work_dir, write_text_file
from factorlab.sources.sinks import append_new, deal_out, fingerprint, new_version, render_factor_list, replace_partitions
from factorlab.sources.tables import read_table

LEGACY_FILE = "discovered_factors.yaml"
CANDIDATE_FILE = "candidate_factors.yaml"
MANIFEST_FILE = "factor_manifest.json"
#: Factors of one run that share a file of the catalog table.
ROWS_IN_FILE = 100_000
ARCHIVE_SCHEMA = "run_id string, name string, archive_path string, size_bytes bigint"


def catalog_files(catalog_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per run: the two identical factor lists (catalog order) and the manifest, as text rows.

    Rendering is JVM-side: one aggregate per run builds the YAML text from the
    run's catalog rows sorted by position.
    """
    per_run = (catalog_rows.groupBy("run_id")
               .agg(F.array_sort(F.collect_list(F.struct("position", "name", "expression", "ic_mean", "ic_ir",
                                                         "description", "enabled"))).alias("rows"))
               .select("run_id", render_factor_list(F.col("rows")).alias("yaml")))
    lists = per_run.select("run_id", F.explode(F.array(
        F.struct(F.lit(LEGACY_FILE).alias("file"), F.col("yaml").alias("content")),
        F.struct(F.lit(CANDIDATE_FILE).alias("file"), F.col("yaml").alias("content")))).alias("f")
    ).select("run_id", "f.file", "f.content")
    man = manifest.select("run_id", F.lit(MANIFEST_FILE).alias("file"),
                          F.to_json(F.struct(*[c for c in manifest.columns]),
                                    {"ignoreNullFields": "false",
                                     "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}).alias("content"))
    return lists.unionByName(man)


def harvest_job(spark: SparkSession, files: DataFrame, launches: DataFrame, out_root: str,
                generated_at=None, generator: str = "factor-miner") -> DataFrame:
    """Scan workspaces, deduplicate factor definitions and publish each run's catalog.

    Writes the catalog table and the per-run files partitioned by run, replacing
    only the partitions of runs that have factors; a run without factors gets
    nothing.  Unreadable or malformed files are skipped.  Without an explicit
    ``generated_at`` each manifest carries the latest modification time of its
    run's workspace files, so re-running on the same input rewrites identical
    files.  Returns the catalog.
    """
    return _harvest(spark, files, launches, out_root, generated_at, generator)[0]


def _harvest(spark: SparkSession, files: DataFrame, launches: DataFrame, out_root: str, generated_at=None,
             generator: str = "factor-miner") -> tuple[DataFrame, DataFrame]:
    """The work of ``harvest_job``: returns the catalog and the text of each file that was written (run_id, file, content)."""
    rows = C.catalog(files)
    if generated_at is None:
        # Stamp each run's manifest with the latest change to its workspace, so the
        # same input always publishes the same files.
        generated_at = F.col("__generated_at")
    # What is returned and the files are made from the stored rows, not from the table, which has a folder for each run.
    checkpoint_root(spark)
    rows = rows.select(*schemas.CATALOG.fieldNames()).checkpoint()
    table = f"{out_root}/catalog"
    added = path_exists(spark, table)
    replace_partitions(deal_out(rows, "run_id", F.floor(F.col("position") / ROWS_IN_FILE)), table, ["run_id"])
    manifest = C.catalog_manifest(rows, R.registry_latest(launches), generated_at, generator,
                                  stamps=files.groupBy("run_id").agg(F.max("modified_at").alias("__generated_at")))
    texts = catalog_files(rows, manifest).checkpoint()
    # Dealt out by the hash, because Spark drops a repartition by a column that the rows are partitioned by already.
    replace_partitions(deal_out(texts, F.xxhash64("run_id")), f"{out_root}/files", ["run_id", "file"], "text")
    # A table that was there before may hold other runs, too.
    return stored_catalog(spark, out_root) if added else rows, texts


def stored_catalog(spark: SparkSession, catalog_root: str) -> DataFrame:
    """The catalog of all runs harvested to ``catalog_root``; its many folders are read once."""
    checkpoint_root(spark)
    stored = spark.read.schema(schemas.CATALOG).parquet(f"{catalog_root}/catalog")
    return stored.select(*schemas.CATALOG.fieldNames()).checkpoint()


def copy_run_file(spark: SparkSession, files_root: str, run_id: str, file: str, target: str) -> bool:
    """Copy one published per-run catalog file folder with the Hadoop file system (no data via Python)."""
    src = f"{files_root}/run_id={run_id}/file={file}"
    if not path_exists(spark, src):
        return False
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sp, tp = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(target)
    jvm.org.apache.hadoop.fs.FileUtil.copy(sp.getFileSystem(conf), sp, tp.getFileSystem(conf), tp, False, conf)
    return True


def archive_job(spark: SparkSession, run_files: DataFrame, archive_root: str) -> DataFrame:
    """Add allow-listed files not archived before to the per-run archive; never rewrite one.  Returns the archive."""
    add_to_archive(run_files, archive_root)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_root).select("run_id", "name", "archive_path",
                                                                          "size_bytes")


def add_to_archive(run_files: DataFrame, archive_root: str) -> None:
    """The work of ``archive_job``, without reading the archive's many folders back."""
    listed = A.archivable(run_files.where(F.col("run_id").isNotNull()))
    append_new(listed, archive_root, ["run_id", "name"], partition_by=("run_id",), small=True)


def latest_job(spark: SparkSession, summary: DataFrame, catalog_rows: DataFrame, picks: DataFrame,
               latest_root: str, files_root: str | None = None) -> DataFrame:
    """Overwrite the latest run summary and latest factor catalog, pointer last.

    The summary row of the 'latest' run and the catalog of the
    'latest_with_factors' run are written into a new version folder; the
    legacy factor list is always written, the candidate list and manifest only
    when the run published them.  Without a run with factors the previous
    catalog stays in force.  When neither changed (same content fingerprint)
    nothing is written, so a repeated job changes no output.  Returns the
    latest catalog rows in position order.
    """
    chosen = {r["pick"]: r["run_id"] for r in picks.select("pick", "run_id").collect()}
    pointer_path = f"{latest_root}/_CURRENT"
    previous = json.loads(read_text_file(spark, pointer_path) or "{}")
    pointer = dict(previous)
    if "latest" in chosen:
        mine = summary.where(F.col("run_id") == chosen["latest"])
        fp = fingerprint(mine)
        if previous.get("summary_fingerprint") != fp:
            v = new_version()
            mine.coalesce(1).write.mode("errorifexists").json(f"{latest_root}/summary/{v}")
            pointer.update(summary=v, summary_fingerprint=fp)
    if "latest_with_factors" in chosen:
        run_id = chosen["latest_with_factors"]
        mine = catalog_rows.where(F.col("run_id") == run_id)
        fp = fingerprint(mine)
        if previous.get("catalog_fingerprint") != fp:
            v = new_version()
            mine.coalesce(1).write.mode("errorifexists").parquet(f"{latest_root}/catalog/{v}")
            legacy = mine.agg(F.array_sort(F.collect_list(F.struct("position", "name", "expression", "ic_mean",
                                                                   "ic_ir", "description", "enabled"))).alias("r"))
            legacy.select(render_factor_list(F.col("r")).alias("t")).coalesce(1).write.mode("errorifexists") \
                .text(f"{latest_root}/catalog_files/{v}/file={LEGACY_FILE}")
            if files_root is not None:
                for name in (CANDIDATE_FILE, MANIFEST_FILE):
                    copy_run_file(spark, files_root, run_id, name, f"{latest_root}/catalog_files/{v}/file={name}")
            pointer.update(catalog=v, catalog_run_id=run_id, catalog_fingerprint=fp)
    if pointer == previous:
        return _latest_catalog(spark, latest_root, pointer)
    write_text_file(spark, pointer_path, json.dumps(pointer, sort_keys=True) + "\n")
    return _latest_catalog(spark, latest_root, pointer)


def _latest_catalog(spark: SparkSession, latest_root: str, pointer: dict) -> DataFrame:
    if "catalog" not in pointer:
        return spark.createDataFrame([], schemas.CATALOG)
    return (spark.read.schema(schemas.CATALOG).parquet(f"{latest_root}/catalog/{pointer['catalog']}")
            .orderBy("position"))



def refresh_latest(spark: SparkSession, root: str, registry: DataFrame, catalog_rows: DataFrame, catalog_root: str,
                   latest_root: str) -> DataFrame:
    """Refresh the latest pointers from the harvested ``catalog_rows``, with the factor files and manifest at ``catalog_root``."""
    counts = C.factor_counts(catalog_rows)
    summary = R.run_summary(registry, counts, L.log_counts(L.valid_records(read_table(spark, root, "log_records"))))
    return latest_job(spark, summary, catalog_rows, R.latest_run(registry, counts), latest_root, f"{catalog_root}/files")


def upload_job(spark: SparkSession, root: str, out_root: str, catalog_root: str | None = None,
               catalog_rows: DataFrame | None = None) -> DataFrame:
    """Archive every run, tally transfers, check gaps and refresh the latest pointers.

    Side outputs land under ``out_root``; the result is the artifact index of all runs after the job.  Without a
    harvest at ``catalog_root`` the workspaces are harvested first, once; ``catalog_rows`` is what that harvest returned,
    if it is at hand.  Re-running on unchanged input changes no output.
    """
    launches = read_table(spark, root, "run_launches")
    run_files = read_table(spark, root, "run_files")
    uploads = read_table(spark, root, "uploads")
    registry = R.registry_latest(launches)
    add_to_archive(run_files, f"{out_root}/archive")
    A.transfer_tally(uploads).write.mode("overwrite").parquet(f"{out_root}/transfer_tally")
    A.archive_gaps(registry, run_files).write.mode("overwrite").parquet(f"{out_root}/archive_gaps")
    if catalog_root is None:
        catalog_root = f"{out_root}/catalog"
        catalog_rows = harvest_job(spark, read_table(spark, root, "workspace_files"), launches, catalog_root)
    elif catalog_rows is None:
        catalog_rows = stored_catalog(spark, catalog_root)
    refresh_latest(spark, root, registry, catalog_rows, catalog_root, f"{out_root}/latest")
    return A.artifact_index(registry, run_files, uploads)


def catalog_harvest(spark: SparkSession, root: str) -> DataFrame:
    return harvest_job(spark, read_table(spark, root, "workspace_files"), read_table(spark, root, "run_launches"),
                       work_dir(spark, "catalog_harvest"))


def catalog_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every run's catalog files; returns the written (run_id, file, content) rows."""
    _, texts = _harvest(spark, read_table(spark, root, "workspace_files"), read_table(spark, root, "run_launches"),
                        work_dir(spark, "catalog_publish"))
    # A text file ends its last line.
    return texts.select("run_id", "file", F.concat("content", F.lit("\n")).alias("content"))


def archive_publish(spark: SparkSession, root: str) -> DataFrame:
    return archive_job(spark, read_table(spark, root, "run_files"), work_dir(spark, "archive_publish"))


def latest_publish(spark: SparkSession, root: str) -> DataFrame:
    launches, out = read_table(spark, root, "run_launches"), work_dir(spark, "latest_publish")
    rows = harvest_job(spark, read_table(spark, root, "workspace_files"), launches, f"{out}/catalog")
    return refresh_latest(spark, root, R.registry_latest(launches), rows, f"{out}/catalog", f"{out}/latest")


def upload_results(spark: SparkSession, root: str) -> DataFrame:
    return upload_job(spark, root, work_dir(spark, "upload_results"))
