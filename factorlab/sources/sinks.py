"""Publishing helpers: versioned datasets, per-run files and append-only tables.

A versioned dataset is written into a fresh ``v-<id>`` folder; a small
``_CURRENT`` pointer naming that folder is written last, so a reader sees either
the old or the new dataset, never a half-written one, and a stopped job leaves
the previous version in force.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.session import path_exists, read_text_file, write_text_file

POINTER = "_CURRENT"
#: Times in JSON records keep their microseconds.
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def new_version() -> str:
    return f"v-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def _pointer(spark: SparkSession, path: str) -> list[str]:
    text = read_text_file(spark, f"{path.rstrip('/')}/{POINTER}")
    return text.split("\n") if text else []


def current_version(spark: SparkSession, path: str) -> str | None:
    lines = _pointer(spark, path)
    return lines[0].strip() if lines and lines[0].strip() else None


def fingerprint(df: DataFrame) -> str:
    """Order-independent content fingerprint: row count and sum of row hashes (one aggregate pass)."""
    row = df.agg(F.count("*").alias("n"),
                 F.sum(F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}:{row['h']}"


def publish(df: DataFrame, path: str, partition_by=(), sort_by=(), fmt: str = "parquet",
            range_partitions: int | None = None, skip_unchanged: bool = True) -> str:
    """Write ``df`` as a new version of the dataset at ``path`` and point readers at it.

    With ``skip_unchanged`` the content fingerprint is compared with the one
    stored beside the pointer first; an unchanged dataset is not rewritten, so
    repeating a job on the same input changes no files.
    """
    spark = df.sparkSession
    base = path.rstrip("/")
    fp = fingerprint(df) if skip_unchanged else ""
    old = _pointer(spark, base)
    if skip_unchanged and len(old) > 1 and old[1].strip() == fp:
        return old[0].strip()
    version = new_version()
    out = df
    if sort_by:
        n = range_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # The partition columns lead the in-file sort, so the writer keeps this order.
        out = out.repartitionByRange(n, *sort_by).sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(f"{base}/{version}")
    write_text_file(spark, f"{base}/{POINTER}", f"{version}\n{fp}\n")
    return version


def read_published(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The current version of a versioned dataset, or None if none was published."""
    version = current_version(spark, path)
    if version is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{path.rstrip('/')}/{version}")


def write_json_file(spark: SparkSession, path: str, payload: dict) -> None:
    write_text_file(spark, path, json.dumps(payload, indent=2, ensure_ascii=False) + "\n")


def deal_out(df: DataFrame, *columns) -> DataFrame:
    """``df`` with equal ``columns`` in one task, over a fixed number of tasks.

    Writing many small files takes time, not bytes, but adaptive execution merges tasks by their bytes.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def append_new(df: DataFrame, path: str, keys, partition_by=(), schema=None, small: bool = False) -> None:
    """Append the rows of ``df`` whose ``keys`` are not in the table at ``path`` yet.

    ``small`` says that no partition has many rows; each is then written by one task, and all tasks take part.

    Rows already present are never rewritten, so repeating the append after a
    stop adds nothing twice.  Nothing is returned: the anti-join, evaluated
    again after the append, would no longer find the rows it just added.
    """
    spark = df.sparkSession
    keys = list(keys)
    fresh = df
    if path_exists(spark, path):
        # Read with a declared schema: an earlier empty append leaves no file to infer one from.
        existing = (spark.read.schema(schema if schema is not None else df.schema).parquet(path)
                    .select(*[F.col(k).alias(f"__k_{k}") for k in keys]))
        # Keys may hold NULLs (e.g. an unfinished run's end time), so they match null-safely.
        cond = [df[k].eqNullSafe(existing[f"__k_{k}"]) for k in keys]
        fresh = df.join(existing, cond, "left_anti")
    if partition_by and small:
        writer = deal_out(fresh, *partition_by).write.mode("append").partitionBy(*partition_by)
    elif partition_by:
        # Rows of a partition are gathered first, or each task would add a file to each partition.
        writer = fresh.hint("rebalance", *map(F.col, partition_by)).write.mode("append").partitionBy(*partition_by)
    else:
        writer = fresh.write.mode("append")
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by, fmt: str = "parquet") -> None:
    """Write ``df`` to the table at ``path``, replacing the partitions that it has rows for and no others.

    Callers gather the rows of a partition in few tasks, or each task adds a file to each partition.  A new table has
    nothing to replace, so its partitions are put in place together instead of one at a time.
    """
    if path_exists(df.sparkSession, path):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = df.write.mode("errorifexists")
    writer.partitionBy(*partition_by).format(fmt).save(path)


def write_run_records(records: DataFrame, path: str) -> DataFrame:
    """Store one record per run, as a table below ``path`` and as JSON in each run's archive folder; returns the table.

    A record replaces its run's earlier one; folders of other runs stay as they are.
    """
    spark = records.sparkSession
    records.write.mode("overwrite").parquet(f"{path}/summary")
    stored = spark.read.schema(records.schema).parquet(f"{path}/summary")
    (deal_out(stored.withColumn("run", F.col("run_id")), "run")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run")
     .json(f"{path}/runs", timestampFormat=JSON_TIME))
    return stored


def json_scalar(c: Column) -> Column:
    """A value as a JSON scalar literal (strings quoted and escaped, NULL as ``null``)."""
    wrapped = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
    return F.regexp_replace(wrapped, r'^\{"v":|\}$', "")


def render_factor_list(rows: Column) -> Column:
    """YAML text of a ``factors:`` list from an array of catalog structs in order."""
    def item(r):
        return F.concat(
            F.lit("- name: "), json_scalar(r["name"]), F.lit("\n"),
            F.lit("  expression: "), json_scalar(r["expression"]), F.lit("\n"),
            F.lit("  ic_mean: "), json_scalar(r["ic_mean"]), F.lit("\n"),
            F.lit("  ic_ir: "), json_scalar(r["ic_ir"]), F.lit("\n"),
            F.lit("  description: "), json_scalar(r["description"]), F.lit("\n"),
            F.lit("  enabled: "), json_scalar(r["enabled"]), F.lit("\n"))
    return F.concat(F.lit("factors:\n"), F.array_join(F.transform(rows, item), ""))
