"""Readers for the warehouse and bucket tables stored as Parquet.

Each table lives in ``<folder>/<name>.parquet``.  Readers only declare the scan;
Catalyst prunes columns and pushes filters down into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_TABLES = ("vehicle_update", "vehicle_registration", "operating_period", "operating_period_metrics")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def vehicle_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicle_update")


def registrations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicle_registration")


def operating_periods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "operating_period")


def period_metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "operating_period_metrics")


def bucket_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket objects (``file_key, body, size_bytes, last_modified``) held as a table.

    Splitting and validating bodies is CPU-bound and map-only; when the scan
    yields fewer partitions than the cluster has cores (a table stored in a few
    large row groups), rows are spread round-robin over the cores first.
    """
    df = read_table(spark, folder, "fleet_files")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def dag_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dag_runs")
