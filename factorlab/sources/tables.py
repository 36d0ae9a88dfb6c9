"""Read the raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every job reads, formats and parses times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema (never inferred)."""
    ensure_utc(spark)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))
