"""A label store that keeps each rater's newest readable record per account.

The store is a :class:`~sketchgrade.sources.bucket_store.BucketStore` keyed by
(task, user_business_key, reviewed_by).  Merging an export keeps per key the
record with the latest ``created_at`` (the larger annotation_id on a tie) and
rewrites only the buckets that change, so replaying a merged export is a
no-op.  The choice per key is an aggregate (``max_by``), which combines
map-side, so an account with very many records is not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources import annotations as A
from ..sources.bucket_store import BucketStore
from ..sources.tables import annotations as read_annotations

KEY = ["task", "user_business_key", "reviewed_by"]
COLUMNS = ["task", "user_business_key", "reviewed_by", "annotation_id", "label_json", "agreement", "created_at"]
SCHEMA = ("task string, user_business_key string, reviewed_by string, annotation_id bigint, label_json string, "
          "agreement double, created_at timestamp")


def store_rows(records: DataFrame) -> DataFrame:
    """Candidate store rows: readable answer objects with an account key."""
    rec = A.parse_records(records).where(F.col("is_object") & F.col("user_business_key").isNotNull())
    return rec.select(*COLUMNS)


def newest_per_key(rows: DataFrame) -> DataFrame:
    order = F.struct("created_at", "annotation_id")
    picked = rows.groupBy(*KEY).agg(F.max_by(F.struct(*COLUMNS), order).alias("r"))
    return picked.select("r.*")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return BucketStore(spark, store, SCHEMA, KEY).read()


def merge_batch(spark: SparkSession, store: str, batch: DataFrame) -> int:
    """Merge one export batch into the store; return the number of the merge it now shows."""
    return BucketStore(spark, store, SCHEMA, KEY).merge(store_rows(batch), newest_per_key)


def label_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole rater export into an empty store, then replay it (a no-op)."""
    store = scratch_path(spark, "label_store")
    records = read_annotations(spark, data_dir)
    first = merge_batch(spark, store, records)
    again = merge_batch(spark, store, records)
    if again != first:
        raise RuntimeError("replaying a merged export changed the label store")
    return read_store(spark, store)


