"""Intermediate tables that cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sketchgrade.session import scratch_path
from sketchgrade.sources.files import Files

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Most columns hold hashes, which repeat too far apart for the default codec to find.
COMPRESSION = {"spark.sql.parquet.compression.codec": "zstd"}


def saved(rows: DataFrame, made: list[str] | None = None, settings: dict[str, str] | None = None) -> DataFrame:
    """Write rows to the shared checkpoint folder as Parquet and read them back.

    The path is added to ``made``, for :func:`discard`; ``settings`` hold
    while the rows are planned and written.

    Like a checkpoint, but columnar and compressed, for tables of many rows.
    Spark removes the shuffle files of the write once it is done.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    if made is not None:
        made.append(path)
    settings = {SHUFFLE_CLEANUP: "true"} | COMPRESSION | (settings or {})
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(rows.schema).parquet(path)


def discard(spark: SparkSession, made: list[str]) -> None:
    """Remove tables that :func:`saved` wrote and nothing reads any more."""
    for path in made:
        Files(spark).remove(path)
