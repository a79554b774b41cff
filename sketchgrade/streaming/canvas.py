"""Continuous canvas jobs with Structured Streaming.

All three jobs read the canvas log as a file stream and keep their
progress in a checkpoint folder, so a stopped job restarts where it left off.
Results are written by ``foreachBatch``, and a batch that is replayed after a
failure changes nothing twice: stores know the last batch they merged, and
folders named by batch id are written anew.  Small ``read_*`` functions give
the current result.

* Latest submission: redelivered events are told by an index of accepted
  events (:mod:`.seen`), so no ids stay in operator state and files may
  arrive in any order.  Every batch merges the end time and number of events
  of its submissions into a store that rewrites only the buckets it touches.
* Daily active students: redeliveries are dropped the same way; every batch
  merges per (day, account) event counts into such a store, and rows with an
  unparsable time, or arriving more than a week after their day, go to a
  quarantine folder.
* System scores: every batch appends its object rows, partitioned by a
  hash bucket of the account, then re-scores the accounts it touched from
  all stored rows of those accounts (only the touched buckets' folders are
  read), with the same batch operators as the offline job, and records
  which accounts it replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timeparse import parse_client_time, utc_date
from ..operators import geometry as G
from ..plans import system
from ..session import scratch_path
from ..sources.bucket_store import BucketStore
from ..sources.files import Files
from ..sources.tables import table_path
from .seen import SeenEvents

USER, SUB = G.USER, G.SUB
PREFIX = "body_result_extensions_"
LATE_DAYS = 7
ACCOUNT_BUCKETS = 64


def canvas_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The canvas log as a stream of parquet files.

    ``source`` is a folder that files arrive in, or a single parquet file
    (read through its folder with a file-name filter).
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if Files(spark).is_file(source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _read_parts(spark: SparkSession, root: str) -> DataFrame | None:
    """All batches written under ``root``; None before the first one.  A store that cannot be read raises."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        return None
    return spark.read.option("basePath", root).parquet(f"{root}/batch_id=*")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- latest submission

def _submissions(spark: SparkSession, store: str) -> BucketStore:
    return BucketStore(spark, store, f"{USER} string, {SUB} string, end_time timestamp, n_rows bigint", [USER, SUB])


def start_latest_submission(spark: SparkSession, source: str, store: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, once: bool = True,
                            wait: bool = True) -> StreamingQuery:
    """Maintain each submission's end time and distinct event count."""
    s = canvas_stream(spark, source, max_files_per_trigger)
    rows = s.where((F.col(PREFIX + "panel") == "right") & F.col("body_actor_account_name").isNotNull()).select(
        "event_id", "stored_at", F.col("body_actor_account_name").alias(USER),
        F.col(PREFIX + "submission_id").alias(SUB), parse_client_time("request_time").alias("ts")).where(F.col("ts").isNotNull())
    seen = SeenEvents(spark, f"{store}/events", f"event_id bigint, stored_at timestamp, {USER} string, {SUB} string, ts timestamp")
    table = _submissions(spark, f"{store}/submissions")

    def write(batch: DataFrame, batch_id: int) -> None:
        ends = seen.accept(batch, batch_id).groupBy(USER, SUB).agg(F.max("ts").alias("end_time"), F.count("*").alias("n_rows"))
        table.merge(ends, lambda both: both.groupBy(USER, SUB).agg(
            F.max("end_time").alias("end_time"), F.sum("n_rows").alias("n_rows")), batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), wait and once)


def read_latest_submission(spark: SparkSession, store: str) -> DataFrame:
    """Current latest submissions per account, from the newest state of every submission."""
    subs = _submissions(spark, f"{store}/submissions").read()
    best = subs.groupBy(F.col(USER).alias("__u")).agg(F.max("end_time").alias("__best"))
    cond = (F.col(USER) == F.col("__u")) & (F.col("end_time") == F.col("__best"))
    return subs.join(best, cond, "left_semi")


def stream_latest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest system submission per student, maintained by a streaming job."""
    root = scratch_path(spark, "stream_latest_submission")
    start_latest_submission(spark, table_path(data_dir, "canvas_events"), f"{root}/store", f"{root}/checkpoint")
    return read_latest_submission(spark, f"{root}/store")


# ---------------------------------------------------------------- daily active students

def _daily_counts(spark: SparkSession, store: str) -> BucketStore:
    return BucketStore(spark, f"{store}/counts", "day date, account string, n_events bigint", ["day", "account"])


def start_daily_active(spark: SparkSession, source: str, store: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, once: bool = True,
                       wait: bool = True) -> StreamingQuery:
    """Maintain event counts per day and account, with a quarantine for unusable rows."""
    s = canvas_stream(spark, source, max_files_per_trigger)
    rows = s.select("event_id", "stored_at", F.col("body_actor_account_name").alias("account"),
                    "request_time", parse_client_time("request_time").alias("ts"))
    seen = SeenEvents(spark, f"{store}/events", "event_id bigint, stored_at timestamp, account string, request_time string, ts timestamp")
    counts = _daily_counts(spark, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = seen.accept(batch, batch_id)
        day = utc_date("ts")
        usable = F.col("ts").isNotNull() & (utc_date("stored_at") <= F.date_add(day, LATE_DAYS))
        marked = batch.withColumn("__ok", F.coalesce(usable, F.lit(False)))
        good = marked.where("__ok").groupBy(day.alias("day"), "account").agg(F.count("*").alias("n_events"))
        counts.merge(good, lambda both: both.groupBy("day", "account").agg(F.sum("n_events").alias("n_events")), batch_id)
        bad = marked.where(~F.col("__ok")).select("event_id", "account", "request_time", "stored_at")
        bad.write.mode("overwrite").parquet(f"{store}/quarantine/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), wait and once)


def read_daily_active(spark: SparkSession, store: str) -> DataFrame:
    return _daily_counts(spark, store).read().groupBy("day").agg(F.sum("n_events").cast("long").alias("n_events"),
                                                             F.count_distinct("account").cast("long").alias("n_students"))


def stream_daily_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active students and events per UTC day, from the canvas stream."""
    root = scratch_path(spark, "stream_daily_active")
    start_daily_active(spark, table_path(data_dir, "canvas_events"), f"{root}/store", f"{root}/checkpoint")
    return read_daily_active(spark, f"{root}/store")


# ---------------------------------------------------------------- system scores

def start_system_scores(spark: SparkSession, source: str, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, once: bool = True,
                        wait: bool = True) -> StreamingQuery:
    """Re-score the latest submission of every account a batch touches."""
    s = canvas_stream(spark, source, max_files_per_trigger)
    rows = G.project_right_panel(s).withColumn(
        "bucket", F.pmod(F.xxhash64(F.col(USER)), F.lit(ACCOUNT_BUCKETS)).cast("int"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/objects/batch_id={batch_id}")
        mine = spark.read.schema(batch.schema).parquet(f"{store}/objects/batch_id={batch_id}")
        touched = mine.where(F.col(USER).isNotNull()).select(USER, "bucket").distinct()
        buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
        if not buckets:
            return
        history = (spark.read.option("basePath", f"{store}/objects").parquet(f"{store}/objects/batch_id=*")
                   .where((F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets)))
        history = history.join(touched.select(USER), USER, "left_semi")
        scores = system.deflection_verdicts(G.latest_object_states(history))
        scores.write.mode("overwrite").parquet(f"{store}/scores/batch_id={batch_id}")
        touched.select(USER).write.mode("overwrite").parquet(f"{store}/touched/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), wait and once)


def read_system_scores(spark: SparkSession, store: str) -> DataFrame:
    """Each account's rows from the newest batch that re-scored it."""
    touched = _read_parts(spark, f"{store}/touched")
    scores = _read_parts(spark, f"{store}/scores")
    if touched is None or scores is None:
        return spark.createDataFrame([], f"{USER} string, {SUB} string, verdict string")
    newest = touched.groupBy(USER).agg(F.max("batch_id").alias("batch_id"))
    return scores.join(newest, [USER, "batch_id"], "left_semi").select(USER, SUB, "verdict")


def stream_system_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflection verdicts of latest submissions, kept current by a streaming job."""
    root = scratch_path(spark, "stream_system_scores")
    start_system_scores(spark, table_path(data_dir, "canvas_events"), f"{root}/store", f"{root}/checkpoint")
    return read_system_scores(spark, f"{root}/store")


