"""Panel datasets on storage: the clean panel, quarantine and prepared panels with dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab import schemas
from factorlab.operators.panel import BAR_COLS
from factorlab.session import path_exists
from factorlab.sources.sinks import publish, read_published, write_json_file

# The data dictionary published next to every panel dataset.
FIELD_DICTIONARY = {
    "open": "Opening price of the day, already adjusted",
    "close": "Closing price of the day, already adjusted",
    "high": "Highest price of the day, already adjusted",
    "low": "Lowest price of the day, already adjusted",
    "volume": "Traded volume of the day",
    "adj_factor": "Cumulative adjustment factor applied to the prices",
}


def write_dictionary(spark: SparkSession, path: str, dataset: str) -> None:
    write_json_file(spark, f"{path.rstrip('/')}/_dictionary.json",
                    {"dataset": dataset, "key": ["datetime", "instrument"], "fields": FIELD_DICTIONARY})


def write_panel(panel: DataFrame, path: str, dataset: str) -> bool:
    """Publish a panel sorted by (datetime, instrument), partitioned by year, with its dictionary.

    An empty panel is not written.  Returns whether anything was written.
    """
    spark = panel.sparkSession
    if panel.isEmpty():
        return False
    out = panel.select(*BAR_COLS).withColumn("year", F.year("datetime"))
    publish(out, path, partition_by=("year",), sort_by=("datetime", "instrument"))
    write_dictionary(spark, path, dataset)
    return True


def read_panel(spark: SparkSession, path: str) -> DataFrame | None:
    df = read_published(spark, path)
    return None if df is None else df.select(*BAR_COLS)


def panel_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_CURRENT")


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Delivered bars with the declared schema (never inferred)."""
    return spark.read.schema(schemas.BARS).parquet(path)
