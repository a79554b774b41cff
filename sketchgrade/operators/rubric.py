"""Declarative rubrics for the three diagram tasks.

A rubric is an ordered list of (condition, verdict) pairs: the first true
condition wins and a null condition is skipped, exactly like SQL ``CASE``.
Every rule below is a plain Column expression, so a whole rubric compiles
into one projection inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import tokens as T

ACCEPT, REJECT, IGNORE = "accept", "reject", "ignore"


def rubric(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """One CASE expression from ordered (condition, verdict) pairs."""
    expr = None
    for cond, verdict in rules:
        expr = F.when(cond, F.lit(verdict)) if expr is None else expr.when(cond, F.lit(verdict))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return expr


def verdict(cond: Column) -> Column:
    """``accept`` when ``cond`` is true, otherwise (false or null) ``reject``."""
    return F.when(cond, F.lit(ACCEPT)).otherwise(F.lit(REJECT))


# --------------------------------------------------------------------------
# Molecule task: two panels, each with a gas, an absorbed-energy level and a
# transferred-energy token.  Missing tokens read as "absent".

MOLECULE_PANEL_COLUMNS = [
    "left_gas", "right_gas", "left_absorbed_energy", "right_absorbed_energy",
    "left_transferred_energy", "right_transferred_energy",
]


def molecule_levels(df: DataFrame) -> DataFrame:
    """Gas names and ordinal ranks from the (already filled) molecule tokens."""
    return df.withColumns({
        "gas_left": T.first_match("left_gas", T.GAS_NAME_PATTERN),
        "gas_right": T.first_match("right_gas", T.GAS_NAME_PATTERN),
        "concentration_left": T.ordinal_rank(T.first_match("left_gas", T.ORDINAL_PATTERN)),
        "concentration_right": T.ordinal_rank(T.first_match("right_gas", T.ORDINAL_PATTERN)),
        "absorbed_left": T.ordinal_rank(T.first_match("left_absorbed_energy", T.ORDINAL_PATTERN)),
        "absorbed_right": T.ordinal_rank(T.first_match("right_absorbed_energy", T.ORDINAL_PATTERN)),
    })


def _both_absent(left: str, right: str) -> Column:
    return (F.col(left) == "absent") & (F.col(right) == "absent")


def gas_flags(df: DataFrame) -> DataFrame:
    """``gas_absent`` and ``gas_correct`` from ``gas_left``/``gas_right``.

    A pair is implausible when the diagram is empty, when either gas is
    nitrogen or sulfur dioxide, or when carbon dioxide faces methane;
    everything else, including unreadable names, counts as plausible.
    """
    gl, gr = F.col("gas_left"), F.col("gas_right")
    bad = ["nitrogen_dioxide", "sulfur_dioxide"]
    absent = _both_absent("left_gas", "right_gas")
    incorrect = (
        F.coalesce(absent, F.lit(False))
        | F.coalesce(gl.isin(bad), F.lit(False))
        | F.coalesce(gr.isin(bad), F.lit(False))
        | F.coalesce((gl == "carbon_dioxide") & (gr == "methane"), F.lit(False))
        | F.coalesce((gl == "methane") & (gr == "carbon_dioxide"), F.lit(False))
    )
    return df.withColumns({
        "gas_absent": F.coalesce(absent, F.lit(False)),
        "gas_correct": ~incorrect,
    })


def score_molecule(df: DataFrame) -> Column:
    """Molecule item: accept a plausible gas pair, ignore an empty diagram."""
    return rubric([(F.col("gas_correct"), ACCEPT), (F.col("gas_absent"), IGNORE)], REJECT)


def ordinal_change_code(left_token: str, right_token: str, left_rank: str, right_rank: str) -> Column:
    """2 if both tokens are absent, 1 if left < right, 0 otherwise; null for an unknown level."""
    lr, rr = F.col(left_rank), F.col(right_rank)
    return (F.when(lr.isNull() | rr.isNull(), F.lit(None).cast("int"))
            .when(_both_absent(left_token, right_token), F.lit(2))
            .otherwise((lr < rr).cast("int")))


def score_level_change(left_token: str, right_token: str, left_rank: str, right_rank: str) -> Column:
    """Ignore an empty pair, accept an increase, reject otherwise; null for unknown levels."""
    lr, rr = F.col(left_rank), F.col(right_rank)
    return rubric([
        (_both_absent(left_token, right_token), IGNORE),
        (lr < rr, ACCEPT),
        (lr >= rr, REJECT),
    ])


def score_concentration(df: DataFrame | None = None) -> Column:
    return score_level_change("left_gas", "right_gas", "concentration_left", "concentration_right")


def score_absorption(df: DataFrame | None = None) -> Column:
    return score_level_change("left_absorbed_energy", "right_absorbed_energy",
                              "absorbed_left", "absorbed_right")


def score_transfer(df: DataFrame | None = None) -> Column:
    """Right panel only: absent ignored, incoming accepted, equal or outgoing rejected."""
    r = F.col("right_transferred_energy")
    return rubric([
        (r == "absent", IGNORE),
        (r == "more_energy_in", ACCEPT),
        (r.isin("equal_energy_in", "more_energy_out"), REJECT),
    ])


def molecule_rules(df: DataFrame) -> DataFrame:
    """All molecule features and the four rule verdicts (tokens must be filled)."""
    out = gas_flags(molecule_levels(df))
    return out.withColumns({
        "concentration_code": ordinal_change_code("left_gas", "right_gas",
                                                  "concentration_left", "concentration_right"),
        "absorbed_code": ordinal_change_code("left_absorbed_energy", "right_absorbed_energy",
                                             "absorbed_left", "absorbed_right"),
        "molecule_rule": score_molecule(out),
        "concentration_rule": score_concentration(),
        "absorption_rule": score_absorption(),
        "transfer_rule": score_transfer(),
    })


# --------------------------------------------------------------------------
# Impacts task: twelve panel tokens, sixteen features after decoding.

IMPACT_FIELDS = ["transferred_energy", "gas", "human_factor", "temperature", "absorbed_energy", "ice"]
IMPACT_PANEL_COLUMNS = [f"{side}_{f}" for side in ("left", "right") for f in IMPACT_FIELDS]
IMPACT_FEATURES = [
    "left_transferred_energy", "right_transferred_energy",
    "left_gas", "right_gas", "left_gas_level", "right_gas_level",
    "left_human_factor", "right_human_factor",
    "left_human_factor_level", "right_human_factor_level",
    "left_temperature", "right_temperature",
    "left_absorbed_energy", "right_absorbed_energy",
    "left_ice", "right_ice",
]
# The seven impacts checks, in report order, named by rubric item.
IMPACT_ITEMS = [
    "transfer", "temperature", "absorption", "ice",
    "molecule_concentration", "human_activity_concentration", "human_activity_molecule",
]
# Activity and gas pairs that belong together: the activity emits or captures the gas.
ACTIVITY_GAS_PAIRS = [
    ("combustion", "carbon_dioxide"),
    ("forest_cover", "carbon_dioxide"),
    ("livestock", "methane"),
    ("gas_capture", "carbon_dioxide"),
    ("gas_capture", "methane"),
]


def impact_panel_features(df: DataFrame) -> DataFrame:
    """Decode the twelve raw tokens into the sixteen feature columns.

    Gas and activity tokens split into a name and a level code; the other
    tokens lose their field prefix; all become codes "0" to "3" where they
    are levels.  A missing gas or activity name is then copied from the
    other panel (levels are not copied).  Other columns pass through.
    """
    decoded = {}
    for side in ("left", "right"):
        gas, hf = F.col(f"{side}_gas"), F.col(f"{side}_human_factor")
        decoded[f"{side}_gas_level"] = T.encode_level(T.first_match(gas, T.LEVEL_PATTERN))
        decoded[f"{side}_gas"] = T.encode_level(T.remove_first(gas, T.LEVEL_SUFFIX_PATTERN))
        decoded[f"{side}_human_factor_level"] = T.encode_level(T.first_match(hf, T.LEVEL_PATTERN))
        decoded[f"{side}_human_factor"] = T.encode_level(T.remove_first(hf, T.LEVEL_SUFFIX_PATTERN))
        decoded[f"{side}_temperature"] = T.encode_level(T.remove_first(f"{side}_temperature", "temperature_"))
        decoded[f"{side}_absorbed_energy"] = T.encode_level(
            T.remove_first(f"{side}_absorbed_energy", "absorbed_energy_"))
        decoded[f"{side}_ice"] = T.encode_level(T.remove_first(f"{side}_ice", "ice_"))
    out = df.withColumns(decoded)
    return out.transform(backfill_pair, "left_gas", "right_gas") \
              .transform(backfill_pair, "left_human_factor", "right_human_factor")


def backfill_pair(df: DataFrame, left: str, right: str, missing: str = "0") -> DataFrame:
    """If one panel's name is missing, take the other panel's."""
    l, r = F.col(left), F.col(right)
    return df.withColumns({
        left: F.when(l == missing, r).otherwise(l),
        right: F.when(r == missing, l).otherwise(r),
    })


def impact_checks(df: DataFrame) -> dict[str, Column]:
    """The seven ``<item>_correct`` verdicts over decoded features."""
    c = F.col
    same_activity = c("left_human_factor") == c("right_human_factor")
    same_gas = c("left_gas") == c("right_gas")
    activity = c("left_human_factor")
    pairs = None
    for act, gas in ACTIVITY_GAS_PAIRS:
        cond = (activity == act) & (c("left_gas") == gas)
        pairs = cond if pairs is None else pairs | cond
    return {
        "transfer_correct": verdict(
            c("left_transferred_energy").isin("more_energy_out", "equal_energy_in")
            & (c("right_transferred_energy") == "more_energy_in")),
        "temperature_correct": verdict(
            (c("left_temperature") > "0") & (c("left_temperature") < c("right_temperature"))),
        "absorption_correct": verdict(c("left_absorbed_energy") < c("right_absorbed_energy")),
        "ice_correct": verdict(
            (c("left_ice") > c("right_ice")) | ((c("left_ice") == "0") & (c("right_ice") == "0"))),
        "molecule_concentration_correct": verdict(
            same_gas & (c("left_gas_level") < c("right_gas_level"))),
        "human_activity_concentration_correct": verdict(
            same_activity & (
                (activity.isin("combustion", "livestock")
                 & (c("left_human_factor_level") < c("right_human_factor_level")))
                | (activity.isin("forest_cover", "gas_capture")
                   & (c("left_human_factor_level") > c("right_human_factor_level"))))),
        "human_activity_molecule_correct": verdict(same_activity & same_gas & pairs),
    }


def impact_rules(df: DataFrame) -> DataFrame:
    """Add the seven checks, ``n_accepted`` and the overall ``all_correct``."""
    checks = impact_checks(df)
    out = df.withColumns(checks)
    n_accepted = sum((F.col(name) == ACCEPT).cast("int") for name in checks)
    return out.withColumns({
        "n_accepted": n_accepted.cast("int"),
        "all_correct": verdict(n_accepted == len(checks)),
    })


def all_accepted(cols: Sequence[str]) -> Column:
    """Human overall verdict: accept only when every named answer is accept."""
    cond = None
    for name in cols:
        term = F.coalesce(F.col(name) == ACCEPT, F.lit(False))
        cond = term if cond is None else cond & term
    return verdict(cond)


# --------------------------------------------------------------------------
# System task: one rubric item over the geometry features.

def score_deflection(df: DataFrame | None = None) -> Column:
    """Accept an up-pointing arrow in a correct cluster plus a down-pointing arrow."""
    return verdict((F.col("has_htm_ht_diff_pos") == 1) & (F.col("n_ht_diff_neg") >= 1))
