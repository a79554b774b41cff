"""Label tables built from the rater export.

Each task's rubric answers are flattened from the JSON answer object into
one column per item, records exported twice count once, and the account
key is parsed from the external id so labels can be joined to the event
logs.  Records whose JSON is broken never reach a label table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import account_key, activity_key, well_formed_id
from ..operators.cleaning import merge_class
from ..sources import annotations as A
from ..sources.tables import annotations as read_annotations


def system_label_rows(records: DataFrame) -> DataFrame:
    """Distinct system labels: external id, the two answers, the two keys."""
    rec = A.task_records(records, "system")
    return rec.select(
        "external_id", *A.flatten_answers(rec, A.SYSTEM_ITEMS),
        "activity_business_key", "user_business_key").distinct()


def impact_label_rows(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct impacts labels with a transfer answer; ignore merged into reject.

    ``extra`` names record columns to keep as well (such as ``reviewed_by``);
    rows are then distinct including them.
    """
    rec = A.task_records(records, "impacts")
    items = list(A.IMPACT_ITEMS.values())
    flat = rec.select("user_business_key", *extra, "agreement", *A.flatten_answers(rec, A.IMPACT_ITEMS))
    return (flat.where(F.col("transfer").isNotNull())
            .transform(merge_class, items, "ignore", "reject")
            .distinct())


def molecule_label_rows(records: DataFrame) -> DataFrame:
    """Distinct molecule labels with four answers, agreement and keys."""
    rec = A.task_records(records, "molecule")
    return rec.select(
        "external_id", "activity_business_key", "user_business_key", "agreement",
        *A.flatten_answers(rec, A.MOLECULE_ITEMS)).distinct()


def system_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """System-task labels: the absorption-and-emission and deflection answers."""
    return system_label_rows(read_annotations(spark, data_dir))


def impact_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impacts-task labels for the seven rubric items."""
    return impact_label_rows(read_annotations(spark, data_dir))


def molecule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Molecule-task labels for the four rubric items."""
    return molecule_label_rows(read_annotations(spark, data_dir))


def external_id_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and account keys of every distinct external id, with a form check."""
    ids = read_annotations(spark, data_dir).select("external_id").distinct()
    return ids.select(
        "external_id",
        activity_key("external_id").alias("activity_business_key"),
        account_key("external_id").alias("user_business_key"),
        well_formed_id("external_id").alias("well_formed"))


def human_verdict_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict counts per task and item over distinct, readable answer objects."""
    rec = A.parse_records(A.distinct_records(read_annotations(spark, data_dir))).where("is_object")
    pairs = rec.select("task", F.explode("answers").alias("item", "verdict"))
    return pairs.groupBy("task", "item", "verdict").agg(F.count("*").cast("long").alias("n"))


def rater_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task and rater: records, skips, unreadable records, mean agreement."""
    rec = A.parse_records(A.distinct_records(read_annotations(spark, data_dir)))
    return rec.groupBy("task", "reviewed_by").agg(
        F.count("*").cast("long").alias("n_records"),
        F.count_if("is_skip").cast("long").alias("n_skip"),
        F.count_if(~F.col("is_valid")).cast("long").alias("n_invalid"),
        F.avg("agreement").alias("mean_agreement"))


def rater_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose raters gave different verdicts on the same item."""
    rec = (A.parse_records(A.distinct_records(read_annotations(spark, data_dir)))
           .where(F.col("is_object") & F.col("user_business_key").isNotNull()))
    pairs = rec.select("task", "user_business_key", "annotation_id",
                       F.explode("answers").alias("item", "verdict")).where(F.col("verdict").isNotNull())
    grouped = pairs.groupBy("task", "user_business_key", "item").agg(
        F.array_sort(F.collect_set("verdict")).alias("verdicts"),
        F.count_distinct("annotation_id").cast("long").alias("n_records"))
    return grouped.where(F.size("verdicts") >= 2)


def label_answers(records: DataFrame) -> DataFrame:
    """Readable records (objects and skips) as label rows with an answer map.

    The answer map is held as a sorted entry array while rows are made
    distinct (maps cannot be compared), then turned back into a map.
    """
    rec = A.parse_records(A.distinct_records(records)).where(F.col("is_object") | F.col("is_skip"))
    entries = F.when(F.col("answers").isNotNull(), F.array_sort(F.map_entries("answers")))
    rows = rec.select("task", "external_id", "activity_business_key", "user_business_key",
                      entries.alias("entries"), "agreement", "is_skip").distinct()
    return rows.select("task", "external_id", "activity_business_key", "user_business_key",
                       F.map_from_entries("entries").alias("item_answers"), "agreement", "is_skip")


def unreadable_records(records: DataFrame) -> DataFrame:
    """Records whose label text is not valid JSON, kept whole for inspection."""
    rec = A.parse_records(A.distinct_records(records))
    return rec.where(~F.col("is_valid")).select(
        "annotation_id", "task", "external_id", "label_json", "agreement", "reviewed_by", "created_at")


def rater_agreement_rows(records: DataFrame) -> DataFrame:
    """Fleiss' kappa of the raters per task and item, from verdict counts.

    A rating is one verdict of one distinct, readable answer object; the
    rated subject is the account.  Accounts with at least two ratings of
    an item count.  For an account with ``n`` ratings of which ``n_j`` give
    verdict ``j``, the observed agreement is the share of agreeing ordered
    rating pairs, ``sum n_j (n_j - 1) / (n (n - 1))``, averaged over
    accounts; the expected agreement is ``sum p_j ** 2`` over the pooled
    verdict shares ``p_j`` of those accounts.  Kappa is
    ``(observed - expected) / (1 - expected)`` and null when every rating
    gives one verdict.

    Only counts are shuffled: ratings are reduced to one row per account
    and verdict before anything else, so no rater pairs are formed and an
    account graded by very many raters stays one small group.
    """
    rec = (A.parse_records(A.distinct_records(records))
           .where(F.col("is_object") & F.col("user_business_key").isNotNull()))
    ratings = (rec.select("task", "user_business_key", F.explode("answers").alias("item", "verdict"))
               .where(F.col("verdict").isNotNull()))
    keys = ["task", "item", "user_business_key"]
    cells = ratings.groupBy(*keys, "verdict").agg(F.count("*").cast("long").alias("n_j"))
    n_j = F.col("n_j")
    accounts = (cells.groupBy(*keys)
                .agg(F.sum("n_j").alias("n"), F.sum(n_j * (n_j - 1)).alias("agreeing_pairs"))
                .where(F.col("n") >= 2))
    observed = accounts.groupBy("task", "item").agg(
        F.count("*").cast("long").alias("n_accounts"),
        F.sum("n").cast("long").alias("n_ratings"),
        F.avg(F.col("agreeing_pairs") / (F.col("n") * (F.col("n") - 1))).alias("observed_agreement"))
    pooled = (cells.join(accounts.select(*keys), keys, "left_semi")
              .groupBy("task", "item", "verdict").agg(F.sum("n_j").alias("n_v")))
    expected = pooled.groupBy("task", "item").agg(
        F.count("*").cast("long").alias("n_verdicts"),
        (F.sum(F.pow("n_v", F.lit(2))) / F.pow(F.sum("n_v"), 2)).alias("expected_agreement"))
    out = observed.join(expected, ["task", "item"])
    kappa = F.try_divide(F.col("observed_agreement") - F.col("expected_agreement"),
                         1 - F.col("expected_agreement"))
    return out.select("task", "item", "n_accounts", "n_ratings", "n_verdicts",
                      "observed_agreement", "expected_agreement",
                      F.when(F.col("expected_agreement") < 1, kappa).alias("kappa"))


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How consistently raters grade the same account, per task and item."""
    return rater_agreement_rows(read_annotations(spark, data_dir))
