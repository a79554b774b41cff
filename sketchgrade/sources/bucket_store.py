"""A table on shared storage that is kept current by key.

Rows lie in buckets by a hash of their key.  Merging a batch reads and writes
only the buckets that hold its keys; the others stay as they are.  What a
reader sees is named by numbered pointer files::

    <root>/pointers/00000003   which folder holds each bucket, after merge 3
    <root>/data/<merge>/bucket=<n>/...

A merge writes its data to a new folder first and then publishes the next
pointer in one step.  If it stops before that, readers still see the table as
it was, and merging the batch again gives the same result.  One writer at a
time; any number of readers.  Data that a store object wrote itself goes once
it has been replaced for ``KEPT`` merges, so a reader has that long to finish.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .files import Files

KEPT = 3


class BucketStore:
    """Rows of ``schema`` with one row per key ``keys``, under the folder ``root``.

    The schema may have any column but ``bucket``.
    ``buckets`` counts for a new store; an existing one keeps its own.  Choose
    it so that a bucket is a fair share of one task's work.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], buckets: int = 64) -> None:
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys
        self.schema = StructType.fromDDL(schema)
        self.files = Files(spark)
        self.made: set[str] = set()
        self.replaced: list[list[str]] = []
        self.new = {"merge": -1, "batch": None, "buckets": buckets, "folders": {}, "digests": {}}

    def pointer(self) -> dict:
        """The newest published pointer."""
        names = [n for n in self.files.names(f"{self.root}/pointers") if n.isdigit()]
        return json.loads(self.files.read(f"{self.root}/pointers/{names[-1]}")) if names else self.new

    def _rows(self, pointer: dict, buckets: list[str]) -> DataFrame:
        paths = [f"{self.root}/data/{pointer['folders'][b]}/bucket={b}" for b in buckets if b in pointer["folders"]]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The table after the last merge; later merges do not change what it returns."""
        pointer = self.pointer()
        return self._rows(pointer, list(pointer["folders"]))

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], batch: int | None = None) -> int:
        """Merge rows into the store and return the number of the merge it now shows.

        ``combine`` turns the stored and the new rows of some keys into one
        row per key.  ``changes`` is read twice.  A ``batch`` number that is
        not above the last one merged was merged before a restart and changes
        nothing.  If no row changes, nothing is published.
        """
        pointer = self.pointer()
        if batch is not None and pointer["batch"] is not None and batch <= pointer["batch"]:
            return pointer["merge"]
        changes = changes.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])
        place = F.pmod(F.xxhash64(*self.keys), F.lit(pointer["buckets"])).cast("int")
        touched = [str(r[0]) for r in changes.select(place.alias("bucket")).distinct().collect()]
        folder = f"{pointer['merge'] + 1:08d}-{uuid.uuid4().hex[:8]}"
        digests = {}
        if touched:
            rows = combine(self._rows(pointer, touched).unionByName(changes)).select(self.schema.names)
            (rows.withColumn("bucket", place).repartition("bucket").write
             .partitionBy("bucket").parquet(f"{self.root}/data/{folder}"))
            written = self.spark.read.schema(StructType([*self.schema, StructField("bucket", IntegerType())]))
            digest = F.concat_ws(" ", F.count("*"), F.bit_xor(F.xxhash64(*self.schema.names)))
            digests = {str(r[0]): r[1] for r in written.parquet(f"{self.root}/data/{folder}").groupBy("bucket").agg(digest).collect()}
        changed = [b for b, digest in digests.items() if pointer["digests"].get(b) != digest]
        if not changed:
            if touched:
                self.files.remove(f"{self.root}/data/{folder}")
            if batch is None:
                return pointer["merge"]
        following = {"merge": pointer["merge"] + 1, "batch": batch, "buckets": pointer["buckets"],
                     "folders": pointer["folders"] | dict.fromkeys(changed, folder),
                     "digests": pointer["digests"] | {b: digests[b] for b in changed}}
        self.made.add(folder)
        self.replaced.append([f"{self.root}/data/{old}/bucket={b}" for b in changed
                              if (old := pointer["folders"].get(b)) in self.made])
        self.files.publish(f"{self.root}/pointers/{following['merge']:08d}", json.dumps(following))
        if len(self.replaced) > KEPT:
            for path in self.replaced.pop(0):
                self.files.remove(path)
        return following["merge"]
