"""Stream sources and idempotent batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab import schemas
from factorlab.session import is_folder, path_exists
from factorlab.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``.

    The table is the folder ``name.parquet`` with files of any name, or else the files ``name*.parquet``.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if is_folder(spark, table_path(folder, name)):
        folder = table_path(folder, name)
    else:
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing a replayed batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partition_by).parquet(path))


def latest_per_key(spark: SparkSession, path: str, keys, schema: str) -> DataFrame:
    """Current rows of an update-mode output: the row from the highest batch per key."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", batch_id bigint").parquet(path)
    value_cols = [c for c in df.columns if c not in (*keys, "batch_id")]
    latest = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
              .select(*keys, "v.*"))
    return latest


def run_to_completion(writer, checkpoint: str, timeout_s: float | None = None):
    """Start a query that processes everything available now, and wait for it."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q
