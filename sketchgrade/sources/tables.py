"""Parquet table access.

Every job reads its inputs through :func:`read_table`, so a data folder is
the only thing a caller supplies.  Columns are selected by the jobs
themselves and Catalyst prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def canvas_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "canvas_events")


def impact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impact_events")


def molecule_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "molecule_events")


def annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotations")
