"""Impacts task: each student's latest save, decoded and scored.

The save log has one row per saved state with twelve panel tokens.  Only
a student's rows at their latest save time are scored (ties kept, so two
submissions saved in the same second both count).  Tokens are decoded
into sixteen categorical features, the seven rubric checks and the overall
verdict are applied, and the result is joined to the human labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import tokens as T
from ..operators import evaluation as E
from ..operators import rubric as R
from ..operators.cleaning import normalize_headers
from ..operators.latest import latest_rows
from ..sources.tables import impact_events
from ..sources.tables import annotations as read_annotations
from .labels import impact_label_rows

ACCOUNT, TIME = "body_actor_account_name", "request_time_time"
CLASSES = ["accept", "reject"]
# Rule verdict column and human label column for each item in the reports.
ITEM_COLUMNS = {item: (f"{item}_correct", item) for item in R.IMPACT_ITEMS}
ITEM_COLUMNS["all_correct"] = ("all_correct", "human_all_correct")
REPORT_ITEMS = list(ITEM_COLUMNS)


def normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impacts log under snake_case names without the extensions prefix."""
    return normalize_headers(impact_events(spark, data_dir))


def latest_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's rows at that student's latest save time."""
    ev = normalized_events(spark, data_dir).select(
        "event_id", ACCOUNT, TIME, "submission_id", *R.IMPACT_PANEL_COLUMNS)
    return latest_rows(ev, ACCOUNT, TIME)


def scored_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest saves with the sixteen features, seven checks and overall verdict."""
    return latest_saves(spark, data_dir).transform(R.impact_panel_features).transform(R.impact_rules)


def labelled_saves(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Scored latest saves inner-joined to the impacts labels on the account.

    ``extra`` keeps more label-record columns (see ``impact_label_rows``).
    """
    labels = impact_label_rows(read_annotations(spark, data_dir), extra)
    saves = scored_saves(spark, data_dir).withColumnRenamed(ACCOUNT, "user_business_key")
    joined = saves.join(labels, "user_business_key", "inner")
    return joined.withColumn("human_all_correct", R.all_accepted(R.IMPACT_ITEMS))


# ---------------------------------------------------------------- queries

def impact_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row at its student's latest impacts save time."""
    return latest_saves(spark, data_dir).select(
        "event_id", F.col(ACCOUNT).alias("user_business_key"), "submission_id",
        F.col(TIME).alias("request_time"))


def impact_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen decoded features of every latest save."""
    feats = latest_saves(spark, data_dir).transform(R.impact_panel_features)
    return feats.select("event_id", *R.IMPACT_FEATURES)


def impact_transfer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy-transfer verdict per latest save."""
    return scored_saves(spark, data_dir).select("event_id", "transfer_correct")


def impact_molecule_concentration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same gas in both panels with a higher level on the right."""
    return scored_saves(spark, data_dir).select("event_id", "molecule_concentration_correct")


def impact_activity_concentration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same activity in both panels, changing in the direction that raises the gas."""
    return scored_saves(spark, data_dir).select("event_id", "human_activity_concentration_correct")


def impact_activity_molecule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both panels pair an activity with the gas it emits or captures."""
    return scored_saves(spark, data_dir).select("event_id", "human_activity_molecule_correct")


def impact_level_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, absorbed-energy and ice verdicts per latest save."""
    return scored_saves(spark, data_dir).select(
        "event_id", "temperature_correct", "absorption_correct", "ice_correct")


def impact_all_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall verdict: accept only when all seven checks accept."""
    return scored_saves(spark, data_dir).select("event_id", "n_accepted", "all_correct")


def impact_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled impacts table: features, rule verdicts and human labels per pair."""
    items = list(R.IMPACT_ITEMS)
    return labelled_saves(spark, data_dir).select(
        "user_business_key", "event_id", "submission_id", F.col(TIME).alias("request_time"),
        *R.IMPACT_FEATURES, *[f"{i}_correct" for i in items], "n_accepted", "all_correct",
        "agreement", *items, "human_all_correct")


def rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item, predicted, actual) for every labelled latest save and item."""
    return E.unpivot_items(labelled_saves(spark, data_dir), ITEM_COLUMNS)


def impact_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule verdict against human label per item, zero cells included."""
    return E.confusion_counts(rule_pairs(spark, data_dir), CLASSES, by=["item"])


def impact_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, no-information rate, kappa and accept-class metrics per item."""
    cells = E.binary_cells(impact_rule_confusion(spark, data_dir), by=["item"])
    return E.binary_metrics(cells).select(
        "item", "n", "accuracy", "no_information_rate", "kappa", "sensitivity", "specificity",
        "ppv", "npv", "f1", "balanced_accuracy")


def impact_rule_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interval, test against the no-information rate and McNemar per item."""
    cells = E.binary_cells(impact_rule_confusion(spark, data_dir), by=["item"])
    return E.binary_tests(cells, by=["item"])


def impact_rule_agreement_by_rater(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each impacts rule agrees with each rater, per item.

    The same comparison as ``impact_rule_metrics``, split by the rater who
    gave the label: a rater whose agreement with the rubric is far from the
    others' points at drift in grading rather than at the rule.  Raters are
    few, so the hot groups are handled by map-side partial aggregation.
    """
    pairs = E.unpivot_items(labelled_saves(spark, data_dir, ("reviewed_by",)), ITEM_COLUMNS,
                            keep=["reviewed_by"])
    cells = E.binary_cells(E.confusion_counts(pairs, CLASSES, by=["reviewed_by", "item"]),
                           by=["reviewed_by", "item"])
    return E.binary_metrics(cells).select(
        "reviewed_by", "item", "n", "accuracy", "no_information_rate", "kappa",
        "sensitivity", "specificity")


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct raw values of each panel column over latest saves, indexed from 0."""
    saves = latest_saves(spark, data_dir)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in R.IMPACT_PANEL_COLUMNS]
    values = saves.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("feature").orderBy(F.col("value").cast("binary"))
    return values.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("level_index"))


def token_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of every panel column, flagging tokens outside the vocabulary."""
    ev = normalized_events(spark, data_dir)
    vocab = T.panel_vocabulary()
    structs = []
    for c in R.IMPACT_PANEL_COLUMNS:
        field = c.split("_", 1)[1]
        v = F.col(c)
        in_vocab = v.isNull() | v.isin(*vocab[field])
        structs.append(F.struct(F.lit(c).alias("column"), v.alias("value"), in_vocab.alias("in_vocabulary")))
    long = ev.select(F.inline(F.array(*structs)))
    return long.groupBy("column", "value", "in_vocabulary").agg(F.count("*").cast("long").alias("n")) \
        .select("column", "value", "n", "in_vocabulary")
