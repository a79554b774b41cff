"""Operational profiles of the event logs and the rater export.

These jobs answer questions a data team asks before trusting the scores:
how much work and labelling there is per day and task, how late and how
duplicated the clickstream is, how long editing sessions last, and how
concentrated activity is in shared accounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparse import parse_client_time, seconds_between, utc_date
from ..operators import geometry as G
from ..sources import annotations as A
from ..sources.tables import annotations as read_annotations
from ..sources.tables import canvas_events, impact_events, molecule_events

PREFIX = "body_result_extensions_"
USER, SUB = G.USER, G.SUB


def _canvas_distinct_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The columns of every event once; a redelivery repeats its row exactly, id included."""
    return canvas_events(spark, data_dir).select("event_id", *columns).distinct()


def task_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(task, account, time) for every timed event of the three tasks."""
    canvas = _canvas_distinct_events(spark, data_dir, "body_actor_account_name", "request_time").select(
        F.lit("system").alias("task"), F.col("body_actor_account_name").alias("account"),
        parse_client_time("request_time").alias("ts"))
    imp = impact_events(spark, data_dir).select(
        F.lit("impacts").alias("task"), F.col("body_actor_account_name").alias("account"),
        F.col("request_time_time").alias("ts"))
    mol = molecule_events(spark, data_dir).select(
        F.lit("molecule").alias("task"), F.col("user_business_key").alias("account"),
        F.col("request_time").alias("ts"))
    return canvas.unionByName(imp).unionByName(mol).where(F.col("ts").isNotNull())


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct active students per task and UTC day."""
    rows = task_activity(spark, data_dir).withColumn("day", utc_date("ts"))
    return rows.groupBy("task", "day").agg(
        F.count("*").cast("long").alias("n_events"),
        F.count_distinct("account").cast("long").alias("n_students"))


def approx_daily_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students per task and day, from one theta sketch per group.

    The sketch holds up to 16,384 hashes, so smaller counts are exact.
    """
    rows = task_activity(spark, data_dir).withColumn("day", utc_date("ts"))
    return rows.groupBy("task", "day").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("account", 14)).cast("long").alias("approx_students"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: events, unparsable client times, late rows and the largest delay."""
    ev = _canvas_distinct_events(spark, data_dir, "stored_at", "request_time").select(
        "stored_at", parse_client_time("request_time").alias("ts"))
    delay = seconds_between(F.col("stored_at"), F.col("ts"))
    return ev.groupBy(utc_date("stored_at").alias("stored_date")).agg(
        F.count("*").cast("long").alias("n_events"),
        F.count_if(F.col("ts").isNull()).cast("long").alias("n_unparsed"),
        F.count_if(delay > 3600).cast("long").alias("n_late"),
        F.max(delay).alias("max_delay_seconds"))


STATE_COLUMNS = ["body_actor_account_name", PREFIX + "submission_id", "request_time", PREFIX + "panel",
                 PREFIX + "object_id"] + [PREFIX + c for c in G.COORDS]


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered event ids and echo rows that repeat an object state."""
    ev = canvas_events(spark, data_dir)
    per_id = ev.groupBy("event_id").agg(F.count("*").alias("c"))
    ids = per_id.agg(F.sum("c").cast("long").alias("n_rows"),
                     F.count("*").cast("long").alias("n_event_ids"),
                     F.count_if(F.col("c") > 1).cast("long").alias("n_redelivered"))
    states = ev.select(*STATE_COLUMNS).distinct().agg(F.count("*").cast("long").alias("n_states"))
    out = single_row(ids, states)
    return out.select("n_rows", "n_event_ids", "n_redelivered", "n_states",
                      (F.col("n_event_ids") - F.col("n_states")).alias("n_echo_ids"))


def submission_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last save, duration, saves and object rows per system submission."""
    # Redelivered copies are identical rows, so filtering before removing
    # them is equivalent and lets the filter reach the parquet scan.
    ev = (canvas_events(spark, data_dir)
          .where((F.col(PREFIX + "panel") == "right") & F.col("body_actor_account_name").isNotNull())
          .select("event_id", "body_actor_account_name", PREFIX + "submission_id", PREFIX + "object_id", "request_time")
          .distinct()
          .select(F.col("body_actor_account_name").alias(USER), F.col(PREFIX + "submission_id").alias(SUB),
                  F.col(PREFIX + "object_id").alias("object_id"), parse_client_time("request_time").alias("ts")))
    s = ev.groupBy(USER, SUB).agg(
        F.min("ts").alias("first_time"), F.max("ts").alias("last_time"),
        F.count_distinct("ts").cast("long").alias("n_saves"),
        F.count("*").cast("long").alias("n_rows"),
        F.count_distinct("object_id").cast("long").alias("n_objects"))
    return s.where(F.col("last_time").isNotNull()).select(
        USER, SUB, "first_time", "last_time",
        seconds_between(F.col("last_time"), F.col("first_time")).alias("duration_seconds"),
        "n_saves", "n_rows", "n_objects")


def submissions_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many students made each number of submissions, per task."""
    canvas = canvas_events(spark, data_dir).where(F.col(PREFIX + "panel") == "right").select(
        F.lit("system").alias("task"), F.col("body_actor_account_name").alias("account"),
        F.col(PREFIX + "submission_id").alias("submission"))
    imp = impact_events(spark, data_dir).select(
        F.lit("impacts").alias("task"), F.col("body_actor_account_name").alias("account"),
        F.col(PREFIX + "submission_id").alias("submission"))
    rows = canvas.unionByName(imp).where(F.col("account").isNotNull())
    per_student = rows.groupBy("task", "account").agg(
        F.count_distinct("submission").cast("long").alias("n_submissions"))
    return per_student.groupBy("task", "n_submissions").agg(F.count("*").cast("long").alias("n_students"))


def hot_account_profile(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The accounts with the most canvas rows (ties at the cut kept) and their share.

    A top-k report: per-account counts are a map-side aggregate; the k-th
    largest count comes from a distributed top-k (k rows reach the driver)
    and the grand total from a one-row aggregate.
    """
    ev = canvas_events(spark, data_dir)
    per = ev.groupBy(F.col("body_actor_account_name").alias(USER)).agg(
        F.count("*").cast("long").alias("n_rows"),
        F.count_distinct(PREFIX + "submission_id").cast("long").alias("n_submissions"))
    leaders = per.select("n_rows").orderBy(F.desc("n_rows")).limit(top).collect()
    if not leaders:
        return per.select(USER, "n_rows", "n_submissions", F.lit(None).cast("double").alias("share"))
    cut = leaders[-1]["n_rows"]
    total = ev.agg(F.count("*")).first()[0]
    return per.where(F.col("n_rows") >= cut).select(
        USER, "n_rows", "n_submissions", (F.col("n_rows") / F.lit(float(total))).alias("share"))


def single_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row (no join)."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task: students with work, with labels, with both, and on one side only."""
    worked = reduce(DataFrame.unionByName, [
        molecule_events(spark, data_dir).select(F.lit("molecule").alias("task"),
                                                F.col("user_business_key").alias("account")),
        impact_events(spark, data_dir).select(F.lit("impacts").alias("task"),
                                              F.col("body_actor_account_name").alias("account")),
        canvas_events(spark, data_dir).where(F.col(PREFIX + "panel") == "right").select(
            F.lit("system").alias("task"), F.col("body_actor_account_name").alias("account")),
    ]).where(F.col("account").isNotNull()).distinct().withColumn("has_events", F.lit(True))
    rec = A.parse_records(A.distinct_records(read_annotations(spark, data_dir))).where("is_valid")
    labelled = (rec.select("task", F.col("user_business_key").alias("account"))
                .where(F.col("account").isNotNull()).distinct().withColumn("has_label", F.lit(True)))
    both = worked.join(labelled, ["task", "account"], "full")
    e, l = F.coalesce("has_events", F.lit(False)), F.coalesce("has_label", F.lit(False))
    return both.groupBy("task").agg(
        F.count_if(e).cast("long").alias("n_with_events"),
        F.count_if(l).cast("long").alias("n_labelled"),
        F.count_if(e & l).cast("long").alias("n_both"),
        F.count_if(l & ~e).cast("long").alias("n_labels_only"),
        F.count_if(e & ~l).cast("long").alias("n_events_only"))
