"""Panel preparation jobs that publish datasets: ingest, prepare and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators import panel as P
from factorlab.session import work_dir
from factorlab.sources.panel_store import (panel_exists, read_bars, read_panel, write_dictionary,
                                           write_panel)
from factorlab.sources.sinks import publish, read_published
from factorlab.sources.tables import table_path

DATASETS = ("full", "sample")


def ingest_job(spark: SparkSession, bars_path: str, out_root: str) -> DataFrame:
    """Read delivered bars, publish the clean panel (by year) and the quarantine of invalid bars.

    Returns the published clean panel, read back from storage so later steps
    start from a materialised table rather than re-cleaning.
    """
    clean, quarantine = P.ingest_bars(read_bars(spark, bars_path))
    publish(quarantine.select("instrument", "datetime", "reason", *P.NUMERIC_COLS), f"{out_root}/quarantine")
    publish(clean.withColumn("year", F.year("datetime")), f"{out_root}/panel", partition_by=("year",))
    return read_published(spark, f"{out_root}/panel").select(*P.BAR_COLS)


def prepare_job(spark: SparkSession, bars_path: str, out_root: str, cutoff=P.HISTORY_START,
                start=P.PERIOD_START, end=P.PERIOD_END, n_instruments: int = 100,
                n_dates: int = 504) -> DataFrame:
    """Clean bars into the full history panel and the sample panel, each with a data dictionary.

    Each dataset is published as a whole (a new version, then its pointer); an
    empty dataset is not written.  Returns the union of the written datasets.
    """
    clean = ingest_job(spark, bars_path, f"{out_root}/ingest")
    full = P.panel_history(clean, cutoff)
    sample = P.panel_sample(clean, cutoff, start, end, n_instruments, n_dates).drop("branch")
    write_panel(full, f"{out_root}/full", "full")
    write_panel(sample, f"{out_root}/sample", "sample")
    return read_prepared(spark, out_root)


def read_prepared(spark: SparkSession, root: str) -> DataFrame:
    """Union of the prepared datasets under ``root`` with a ``dataset`` column."""
    parts = []
    for name in DATASETS:
        df = read_panel(spark, f"{root}/{name}")
        if df is not None:
            parts.append(df.select(F.lit(name).alias("dataset"), *P.BAR_COLS))
    if not parts:
        return spark.createDataFrame([], "dataset string, " + ", ".join(
            f"{c} {t}" for c, t in zip(P.BAR_COLS, ["string", "date"] + ["double"] * 6)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backfill_job(spark: SparkSession, cached_root: str, publish_root: str) -> bool:
    """When both prepared panels exist in the cache, only fill missing published copies.

    Preparation is skipped; each missing published dataset is copied from the
    cache; the data dictionaries are always rewritten.  Returns False (and does
    nothing) when either cached panel is missing, so the caller prepares anew.
    """
    if not all(panel_exists(spark, f"{cached_root}/{name}") for name in DATASETS):
        return False
    for name in DATASETS:
        target = f"{publish_root}/{name}"
        if not panel_exists(spark, target):
            write_panel(read_panel(spark, f"{cached_root}/{name}"), target, name)
        else:
            write_dictionary(spark, target, name)
    return True


def panel_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest_job(spark, table_path(root, "bars"), work_dir(spark, "panel_ingest"))


def panel_prepare(spark: SparkSession, root: str) -> DataFrame:
    return prepare_job(spark, table_path(root, "bars"), work_dir(spark, "panel_prepare"))


def panel_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Prepare into a cache, then backfill an empty publish folder from it without re-preparing."""
    cache = work_dir(spark, "panel_cache")
    prepare_job(spark, table_path(root, "bars"), cache)
    target = work_dir(spark, "panel_publish")
    if not backfill_job(spark, cache, target):
        prepare_job(spark, table_path(root, "bars"), target)
    return read_prepared(spark, target)
