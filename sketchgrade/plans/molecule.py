"""Molecule task: every saved state of a labelled student, scored by four rules.

The molecule log has one row per saved state with a gas, an absorbed-energy
level and a transferred-energy token in each of two panels.  Missing
tokens read as ``absent``.  Unlike the other tasks, every row is scored, not
just the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as E
from ..operators import rubric as R
from ..operators.cleaning import fill_absent, strip_prefixes
from ..sources.tables import annotations as read_annotations
from ..sources.tables import molecule_events
from .labels import molecule_label_rows

PREFIXES = ["body_result_extensions_", "body_context_extensions_"]
CLASSES = ["accept", "reject", "ignore"]
ITEMS = ["molecule", "concentration", "absorption", "transfer"]
RULE_COLUMNS = {item: (f"{item}_rule", item) for item in ITEMS}
# Model features: the raw panel tokens except the left transferred energy.
MODEL_FEATURES = ["left_gas", "right_gas", "left_absorbed_energy", "right_absorbed_energy",
                  "right_transferred_energy"]


def renamed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The molecule log with prefixes stripped and missing tokens filled as absent."""
    ev = strip_prefixes(molecule_events(spark, data_dir), PREFIXES)
    return fill_absent(ev, R.MOLECULE_PANEL_COLUMNS)


def scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return renamed_events(spark, data_dir).transform(R.molecule_rules)


def labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored event of a labelled student, one row per label row."""
    labels = molecule_label_rows(read_annotations(spark, data_dir))
    return scored_events(spark, data_dir).join(labels, "user_business_key", "inner")


def labelled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of a labelled student with its panel tokens as logged, one row per label row."""
    events = strip_prefixes(molecule_events(spark, data_dir), PREFIXES)
    return events.join(molecule_label_rows(read_annotations(spark, data_dir)), "user_business_key").select(
        "event_id", "external_id", "activity_business_key", "user_business_key", "agreement", *ITEMS,
        "request_time", "levelname", "attempt", *R.MOLECULE_PANEL_COLUMNS)


# ---------------------------------------------------------------- queries

def molecule_level_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas names and ordinal levels per event."""
    return renamed_events(spark, data_dir).transform(R.molecule_levels).select(
        "event_id", "gas_left", "gas_right", "concentration_left", "concentration_right",
        "absorbed_left", "absorbed_right")


def molecule_gas_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Molecule item verdict per event."""
    return scored_events(spark, data_dir).select(
        "event_id", "gas_absent", "gas_correct", F.col("molecule_rule").alias("verdict"))


def molecule_concentration_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration item verdict per event."""
    return scored_events(spark, data_dir).select(
        "event_id", "concentration_code", F.col("concentration_rule").alias("verdict"))


def molecule_absorption_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absorption item verdict per event."""
    return scored_events(spark, data_dir).select(
        "event_id", "absorbed_code", F.col("absorption_rule").alias("verdict"))


def molecule_transfer_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer item verdict per event."""
    return scored_events(spark, data_dir).select("event_id", F.col("transfer_rule").alias("verdict"))


def molecule_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled molecule table: tokens, names, levels, flags, rule verdicts, labels."""
    return labelled_events(spark, data_dir).select(
        "user_business_key", "event_id", "request_time", "levelname", "attempt",
        *R.MOLECULE_PANEL_COLUMNS, "gas_left", "gas_right", "concentration_left",
        "concentration_right", "absorbed_left", "absorbed_right", "gas_absent", "gas_correct",
        "concentration_code", "absorbed_code", *[f"{i}_rule" for i in ITEMS],
        "external_id", "activity_business_key", "agreement", *ITEMS)


def molecule_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: n, accuracy, no-information rate and kappa over three classes."""
    pairs = E.unpivot_items(labelled_events(spark, data_dir), RULE_COLUMNS)
    cm = E.confusion_counts(pairs, CLASSES, by=["item"])
    return E.overall_metrics(cm, by=["item"]).select(
        "item", "n", "accuracy", "no_information_rate", "kappa")


def molecule_rule_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per molecule item and class (accept, reject, ignore), the rule's
    one-versus-rest metrics against the human label, with Bowker's test
    that rule and graders confuse classes symmetrically."""
    pairs = E.unpivot_items(labelled_events(spark, data_dir), RULE_COLUMNS)
    cm = E.confusion_counts(pairs, CLASSES, by=["item"])
    return E.class_metrics(cm, by=["item"]).join(E.symmetry_test(cm, by=["item"]), "item")
