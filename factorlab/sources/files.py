"""Readers for data kept as files: workspace trees and published panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators.panel import BAR_COLS, _date
from factorlab.sources.sinks import current_version


def read_workspace_files(spark: SparkSession, root: str, run_id_pattern: str = r"/workspaces/([^/]+)/") -> DataFrame:
    """JSON and Python files below ``root`` as rows of the workspace-files table.

    Uses the binary-file source with recursive lookup; the file source skips
    names starting with ``_`` or ``.``, so such files need another listing.  The
    run id is taken from the path with ``run_id_pattern``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{json,py}").load(root))
    return files.select(F.col("path"), F.regexp_extract("path", run_id_pattern, 1).alias("run_id"),
                        F.col("length").cast("bigint"), F.col("modificationTime").alias("modified_at"),
                        F.col("content"))


def read_panel_fields(spark: SparkSession, path: str, fields=("open", "close", "high", "low", "volume", "adj_factor"),
                      instruments=None, start=None, end=None) -> DataFrame:
    """Chosen fields of a published panel for an instrument list and date range.

    The date range is also stated on the ``year`` partition column, so whole
    years outside it are never listed or read; the remaining filters and the
    field list reach the Parquet scan.
    """
    version = current_version(spark, path)
    base = f"{path.rstrip('/')}/{version}" if version else path
    df = spark.read.parquet(base)
    if start is not None:
        df = df.where((F.col("year") >= F.year(_date(start))) & (F.col("datetime") >= _date(start)))
    if end is not None:
        df = df.where((F.col("year") <= F.year(_date(end))) & (F.col("datetime") <= _date(end)))
    if instruments is not None:
        if isinstance(instruments, DataFrame):
            df = df.join(instruments.select("instrument"), "instrument", "left_semi")
        else:
            df = df.where(F.col("instrument").isin(list(instruments)))
    return df.select("instrument", "datetime", *[c for c in fields if c in BAR_COLS])
