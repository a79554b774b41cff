"""Physical-plan properties that matter at scale."""

import pytest

from sketchgrade.operators import boosting
from sketchgrade.operators import geometry as G
from sketchgrade.plans import impacts, molecule, progress, students, study, system


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [impacts.impact_feature_table, molecule.molecule_feature_table,
                                 system.system_feature_table, impacts.impact_rule_metrics])
def test_feature_pipelines_stay_in_the_jvm(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_near_joins_never_broadcast(spark, sf001):
    pts = system.saved_points(spark, sf001)
    for df in (G.near_pairs(pts), G.site_neighbourhoods(G.point_sites(pts))):
        plan = plan_text(df)
        assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(system.canvas_latest_submission(spark, sf001))
    assert "head_x" not in plan and "molecule_y" not in plan
    assert "EqualTo(body_result_extensions_panel,right)" in plan


def test_latest_submission_reads_the_log_once_without_a_window(spark, sf001):
    df = system.canvas_latest_submission(spark, sf001)
    df.collect()
    plan = plan_text(df)
    assert "Window" not in plan
    assert "ReusedExchange" in plan


def test_feature_joins_reuse_the_aggregate_partitioning(spark, sf001):
    # A null-safe join key would be rewritten into coalesce/isnull terms and
    # shuffle both sides again.
    plan = plan_text(system.system_summary_features(spark, sf001))
    assert "hashpartitioning(coalesce(" not in plan


def test_latest_objects_shuffle_once_for_join_and_distinct(spark, sf001):
    plan = plan_text(system.canvas_right_panel_objects(spark, sf001))
    assert "coalesce(" in plan and "<=>" not in plan and "Window" not in plan


def test_kinds_are_counted_in_one_shuffle_of_points(spark, sf001):
    points = system.saved_points(spark, sf001)
    assert plan_text(G.extent_stats(points)).count("Exchange") == 1


def test_near_sites_are_found_without_another_shuffle(spark, sf001):
    objects = system.by_submission(system.latest_objects(spark, sf001))
    before = {name: spark.conf.get(name, None) for name in system.STAY}
    for name, value in system.STAY.items():
        spark.conf.set(name, value)
    try:
        plan = plan_text(G.group_structure(system._groups(G.object_points(objects))))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert "ShuffledHashJoin" in plan
    assert shuffles and not any(word in line for line in shuffles for word in ("cx#", "x_axis#", "neighbours#"))


def test_features_of_submissions_send_little(spark, sf001, monkeypatch):
    """Features and attempts are written once per submission; no object state is."""
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", None)
    assert system.system_summary_features(spark, sf001).count() > 0
    assert progress.attempt_progress(spark, sf001).count() > 0


def test_rules_are_checked_once_per_feature_state(spark, sf001, monkeypatch):
    given, check = [], study.with_rules_met
    monkeypatch.setattr(study, "TASKS", [study.MOLECULE])
    monkeypatch.setattr(study, "with_rules_met", lambda work, features, rules: given.append(
        (work.count(), work.select(*features).distinct().count())) or check(work, features, rules))
    assert study.fitted_model_rules(spark, sf001).count() and study.model_feature_use(spark, sf001).count()
    assert len(given) == 2 and all(rows == states for rows, states in given)


def test_draws_of_accounts_carry_numbers_only(spark):
    cells = spark.createDataFrame([("t", "i", "a", "accept", "reject", 2)],
                                  "task string, item string, user_business_key string, predicted string, actual string, n bigint")
    plan = students.drawn_again(cells)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [kind#" in plan and "Aggregate [task#" in plan


def test_rules_are_met_by_their_conditions(spark):
    """Rows of texts and numbers against made-up rules: bounds, missing values and values outside all levels."""
    def condition(feature, values=None, above=None, up_to=None, missing=False):
        return {"feature": feature, "values": values, "above": above, "up_to": up_to, "missing": missing}

    rules = [[{"conditions": [condition("a", values=["x", "y"])]}, {"conditions": [condition("a", values=["z"], missing=True)]}],
             [{"conditions": [condition("n", up_to=1.5, missing=True)]}, {"conditions": [condition("n", above=1.5), condition("a", values=["x"])]},
              {"conditions": []}]]
    rows = spark.createDataFrame([(0, "x", 1.5), (1, "y", 2.0), (2, None, None), (3, "x", float("nan")), (4, "w", -1.0)], "id int, a string, n double")
    met = {r.id: (r.met.i0, r.met.i1) for r in rows.select("id", boosting.rules_met(["a", "n"], rules).alias("met")).collect()}
    assert met == {0: ([0], [0, 2]), 1: ([0], [2]), 2: ([1], [0, 2]), 3: ([0], [1, 2]), 4: ([], [0, 2])}
