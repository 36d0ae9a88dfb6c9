"""Factor harvest jobs against plain-Python versions of their definitions, plus edge cases."""

import pytest
from tests.compare import rows_equal, spark_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _files(spark, rows):
    return spark.createDataFrame(
        [(p, "r1", len(c), bytearray(c)) for p, c in rows],
        "path string, run_id string, length bigint, content binary").withColumn(
        "modified_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())


def test_harvest_is_repeatable(spark, scratch):
    from factorlab.plans.publish import harvest_job
    from factorlab.sources.tables import read_table
    folder = data_dir("sf0.01")
    files, launches = read_table(spark, folder, "workspace_files"), read_table(spark, folder, "run_launches")
    first = spark_rows(harvest_job(spark, files, launches, scratch))
    texts1 = sorted(spark_rows(spark.read.text(f"{scratch}/files", wholetext=True)))
    second = spark_rows(harvest_job(spark, files, launches, scratch))
    texts2 = sorted(spark_rows(spark.read.text(f"{scratch}/files", wholetext=True)))
    assert rows_equal(first, second)[0]
    assert texts1 == texts2
    legacy = spark.read.text(f"{scratch}/files", wholetext=True).where("file = 'discovered_factors.yaml'")
    cand = spark.read.text(f"{scratch}/files", wholetext=True).where("file = 'candidate_factors.yaml'")
    assert sorted(spark_rows(legacy.select("run_id", "value"))) == sorted(spark_rows(cand.select("run_id", "value")))
    runs_with_files = {r[0] for r in spark_rows(legacy.select("run_id"))}
    assert runs_with_files == {r[0] for r in first}
