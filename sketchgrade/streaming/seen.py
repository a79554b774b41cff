"""Tell new events from ones that came before, without keeping ids in memory.

A redelivered event repeats its row exactly, so it carries the arrival time of
the first delivery.  Accepted events are therefore filed by their arrival day::

    <root>/day=<arrival day>/batch_id=<n>/...

and a batch is compared only with the days its own rows carry.  How many ids
are read follows the batch, however long the log grows, and files may arrive
in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparse import utc_date
from ..sources.files import Files


class SeenEvents:
    """Accepted events of a stream under ``root``, with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, event_id: str = "event_id", arrival: str = "stored_at") -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.event_id, self.arrival = event_id, arrival
        self.files = Files(spark)

    def _read(self, days: list[str]) -> DataFrame:
        known = set(self.files.names(self.root))
        paths = [f"{self.root}/day={day}" for day in days if f"day={day}" in known]
        if not paths:
            return self.spark.createDataFrame([], f"{self.schema}, day string, batch_id bigint")
        return (self.spark.read.schema(f"{self.schema}, day string, batch_id bigint")
                .option("basePath", self.root).parquet(*paths))

    def accept(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """File the events of a batch that no earlier batch had, and return them, each once.

        A batch that is given again after a failure replaces what it filed.
        Rows without an arrival time share one day.
        """
        rows = batch.withColumn("day", F.coalesce(utc_date(self.arrival).cast("string"), F.lit("none"))).persist()
        try:
            days = [r[0] for r in rows.select("day").distinct().collect()]
            before = self._read(days).where(F.col("batch_id") < batch_id).select("day", self.event_id)
            fresh = rows.dropDuplicates(["day", self.event_id]).join(before, ["day", self.event_id], "left_anti")
            (fresh.withColumn("batch_id", F.lit(batch_id)).repartition("day").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.root))
        finally:
            rows.unpersist()
        return self._read(days).where(F.col("batch_id") == batch_id).drop("day", "batch_id")
