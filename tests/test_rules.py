"""Exhaustive truth tables of the rubric rules over their small vocabularies."""

from collections import Counter
from itertools import product

from sketchgrade.operators import rubric as R

LEVELS = [None, "low", "medium", "high"]


def molecule_frame(spark, rows):
    cols = ["event_id", *R.MOLECULE_PANEL_COLUMNS]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'event_id' else 'string'}" for c in cols))


def count(rows, col):
    return Counter(r[col] for r in rows)


def test_gas_rule_truth_table(spark):
    names = ["absent", "carbon_dioxide_low", "methane_low", "nitrogen_dioxide_low", "sulfur_dioxide_low"]
    rows = [(i, l, r, "absent", "absent", "absent", "absent") for i, (l, r) in enumerate(product(names, names))]
    out = molecule_frame(spark, rows).transform(R.molecule_rules).collect()
    assert count(out, "molecule_rule") == {"accept": 6, "reject": 18, "ignore": 1}


def test_level_rules_truth_table(spark):
    toks = ["absent", "carbon_dioxide_low", "carbon_dioxide_medium", "carbon_dioxide_high"]
    rows = [(i, l, r, "absent", "absent", "absent", "absent") for i, (l, r) in enumerate(product(toks, toks))]
    out = molecule_frame(spark, rows).transform(R.molecule_rules).collect()
    assert count(out, "concentration_rule") == {"accept": 6, "reject": 9, "ignore": 1}
    energy = ["absent", "absorbed_energy_low", "absorbed_energy_medium", "absorbed_energy_high"]
    rows = [(i, "absent", "absent", l, r, "absent", "absent") for i, (l, r) in enumerate(product(energy, energy))]
    out = molecule_frame(spark, rows).transform(R.molecule_rules).collect()
    assert count(out, "absorption_rule") == {"accept": 6, "reject": 9, "ignore": 1}


def test_unknown_levels_give_null(spark):
    rows = [(1, "carbon_dioxide", "Methane_high", "absorbed_energy", "absent", "absent", "Absent")]
    out = molecule_frame(spark, rows).transform(R.molecule_rules).collect()[0]
    assert out["concentration_left"] is None and out["concentration_right"] == 3
    assert out["gas_right"] is None and out["gas_correct"] is True
    assert out["concentration_rule"] is None and out["concentration_code"] is None
    assert out["absorption_rule"] is None and out["transfer_rule"] is None


def test_transfer_rule(spark):
    toks = ["absent", "more_energy_in", "equal_energy_in", "more_energy_out"]
    rows = [(i, "absent", "absent", "absent", "absent", "absent", t) for i, t in enumerate(toks)]
    out = molecule_frame(spark, rows).transform(R.molecule_rules).collect()
    assert count(out, "transfer_rule") == {"accept": 1, "reject": 2, "ignore": 1}


MODEL_ANSWER = {
    "left_transferred_energy": "equal_energy_in", "right_transferred_energy": "more_energy_in",
    "left_gas": "carbon_dioxide_low", "right_gas": "carbon_dioxide_high",
    "left_human_factor": "combustion_low", "right_human_factor": "combustion_high",
    "left_temperature": "temperature_low", "right_temperature": "temperature_high",
    "left_absorbed_energy": "absorbed_energy_low", "right_absorbed_energy": "absorbed_energy_high",
    "left_ice": "ice_high", "right_ice": "ice_low",
}


def impact_frame(spark, dicts):
    schema = "event_id long, " + ", ".join(f"{c} string" for c in R.IMPACT_PANEL_COLUMNS)
    rows = [(i, *[d.get(c) for c in R.IMPACT_PANEL_COLUMNS]) for i, d in enumerate(dicts)]
    return spark.createDataFrame(rows, schema).transform(R.impact_panel_features).transform(R.impact_rules)


def test_transfer_check_truth_table(spark):
    toks = [None, "more_energy_in", "equal_energy_in", "more_energy_out"]
    dicts = [{"left_transferred_energy": l, "right_transferred_energy": r} for l, r in product(toks, toks)]
    out = impact_frame(spark, dicts).collect()
    assert count(out, "transfer_correct") == {"accept": 2, "reject": 14}


def test_level_checks_truth_tables(spark):
    def tok(prefix, lv):
        return None if lv is None else f"{prefix}_{lv}"
    dicts = [{"left_temperature": tok("temperature", l), "right_temperature": tok("temperature", r),
              "left_absorbed_energy": tok("absorbed_energy", l), "right_absorbed_energy": tok("absorbed_energy", r),
              "left_ice": tok("ice", l), "right_ice": tok("ice", r)} for l, r in product(LEVELS, LEVELS)]
    out = impact_frame(spark, dicts).collect()
    assert count(out, "temperature_correct")["accept"] == 3
    assert count(out, "absorption_correct")["accept"] == 6
    assert count(out, "ice_correct")["accept"] == 7


def test_model_answer_passes_everything(spark):
    variants = [MODEL_ANSWER, {**MODEL_ANSWER, "left_gas": None}, {**MODEL_ANSWER, "left_temperature": None}]
    out = impact_frame(spark, variants).orderBy("event_id").collect()
    assert [r["n_accepted"] for r in out] == [7, 7, 6]
    assert [r["all_correct"] for r in out] == ["accept", "accept", "reject"]
    assert out[2]["temperature_correct"] == "reject"


def test_backfill_copies_names_not_levels(spark):
    out = impact_frame(spark, [{"left_gas": None, "right_gas": "methane_high"}]).collect()[0]
    assert (out["left_gas"], out["right_gas"]) == ("methane", "methane")
    assert (out["left_gas_level"], out["right_gas_level"]) == ("0", "3")
    assert out["molecule_concentration_correct"] == "accept"


def test_activity_checks(spark):
    rising = {"left_human_factor": "livestock_low", "right_human_factor": "livestock_high",
              "left_gas": "methane_low", "right_gas": "methane_high"}
    falling = {"left_human_factor": "forest_cover_high", "right_human_factor": "forest_cover_low",
               "left_gas": "methane_low", "right_gas": "methane_high"}
    out = impact_frame(spark, [rising, falling]).orderBy("event_id").collect()
    assert [r["human_activity_concentration_correct"] for r in out] == ["accept", "accept"]
    assert [r["human_activity_molecule_correct"] for r in out] == ["accept", "reject"]
