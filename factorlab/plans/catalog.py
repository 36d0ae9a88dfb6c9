"""Factor harvesting jobs over the workspace files of all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.operators import catalog as C
from factorlab.operators.runs import registry_latest
from factorlab.sources.tables import read_table


def scanned(spark: SparkSession, root: str) -> DataFrame:
    return C.workspace_scan(read_table(spark, root, "workspace_files"))


def registry(spark: SparkSession, root: str) -> DataFrame:
    return registry_latest(read_table(spark, root, "run_launches"))


def catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_dedup(C.factor_candidates(scanned(spark, root)))


def workspace_scan(spark: SparkSession, root: str) -> DataFrame:
    return scanned(spark, root)


def formula_filter(spark: SparkSession, root: str) -> DataFrame:
    return C.formula_filter(scanned(spark, root)).select("run_id", "path")


def json_factors(spark: SparkSession, root: str) -> DataFrame:
    return C.json_factors(scanned(spark, root))


def factor_normalise(spark: SparkSession, root: str) -> DataFrame:
    return C.factor_normalise(C.json_finds(scanned(spark, root)))


def source_factors(spark: SparkSession, root: str) -> DataFrame:
    return C.source_factors(C.formula_filter(scanned(spark, root)))


def factor_candidates(spark: SparkSession, root: str) -> DataFrame:
    return C.factor_candidates(scanned(spark, root))


def catalog_dedup(spark: SparkSession, root: str) -> DataFrame:
    return catalog_rows(spark, root)


def catalog_manifest(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_manifest(catalog_rows(spark, root), registry(spark, root))


def factor_recurrence(spark: SparkSession, root: str) -> DataFrame:
    return C.factor_recurrence(catalog_rows(spark, root))


def new_factors(spark: SparkSession, root: str) -> DataFrame:
    return C.new_factors(catalog_rows(spark, root), registry(spark, root))
