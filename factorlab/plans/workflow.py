"""The end-to-end research run: sync, prepare, harvest, archive and publish.

Mining itself is an external process; its workspaces and captured output are
the inputs here.  Failed runs are archived before the run report marks the
job as failed, so their logs are never lost.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators import catalog as C
from factorlab.operators import runs as R
from factorlab.plans import prepare, publish, sync
from factorlab.sources.tables import read_table, table_path

REPORT_SCHEMA = "step string, status string, output_rows bigint, seconds double"


def full_run_job(spark: SparkSession, root: str, out_root: str, remote_store: str, local_store: str) -> DataFrame:
    """Run every step in order and return one report row per step.

    When the sync or the preparation fails, the report says so and the later steps still run, so that the logs of
    failed runs are archived all the same.
    """
    report = []

    def step(name, fn, needed=True):
        t0 = time.time()
        try:
            df = fn()
        except Exception:
            if needed:
                raise
            logging.getLogger(__name__).exception("step %s failed", name)
            report.append((name, "failed", 0, round(time.time() - t0, 3)))
            return None
        n = df.count() if df is not None else 0
        report.append((name, "ok", n, round(time.time() - t0, 3)))
        return df

    step("sync", lambda: sync.sync_job(spark, read_table(spark, root, "manifests"), remote_store, local_store,
                                       f"{out_root}/sync"), needed=False)
    step("prepare_data", lambda: prepare.prepare_job(spark, table_path(root, "bars"), f"{out_root}/panel"), needed=False)
    catalog_rows = step("factor_collection", lambda: publish.harvest_job(
        spark, read_table(spark, root, "workspace_files"), read_table(spark, root, "run_launches"),
        f"{out_root}/catalog"))
    registry = R.registry_latest(read_table(spark, root, "run_launches"))
    status = R.run_status(registry, C.factor_counts(catalog_rows))
    failed = status.where(F.col("status") == "failed").select("run_id")
    step("archive_failed", lambda: publish.archive_job(
        spark, read_table(spark, root, "run_files").join(failed, "run_id", "left_semi"), f"{out_root}/upload/archive"))
    step("upload", lambda: publish.upload_job(spark, root, f"{out_root}/upload", f"{out_root}/catalog", catalog_rows))
    n_failed = failed.count()
    broken = n_failed or any(status == "failed" for _, status, *_ in report)
    report.append(("run", "failed" if broken else "ok", n_failed, 0.0))
    return spark.createDataFrame(report, REPORT_SCHEMA)
