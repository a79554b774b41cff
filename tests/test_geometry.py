"""Hand-made diagrams with known location groups, flags and verdicts.

Coordinates below are in shifted axes; raw canvas values are x + 385 and
617 - y.  All accounts and objects are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sketchgrade.operators import geometry as G
from sketchgrade.plans import system

P = "body_result_extensions_"
SCHEMA = (f"body_actor_account_name string, {P}submission_id string, request_time string, {P}panel string, "
          f"{P}object_id string, {P}head_x double, {P}head_y double, {P}tail_x double, {P}tail_y double, "
          f"{P}molecule_x double, {P}molecule_y double")


def arrow(name, head, tail):
    return (name, head[0] + 385.0, 617.0 - head[1], tail[0] + 385.0, 617.0 - tail[1], None, None)


def molecule(name, at):
    return (name, None, None, None, None, at[0] + 385.0, 617.0 - at[1])


A1 = arrow("path_1", (100, 100), (100, 300))
A2 = arrow("path_2", (110, 300), (300, 100))
CASES = {
    "g1": [A1, molecule("carbon_dioxide_1", (105, 305)), A2],
    "g2": [A1, molecule("carbon_dioxide_1", (400, 305)), A2],
    "g3": [A1, molecule("nitrogen_dioxide_1", (105, 305)), A2],
    "g4": [A1, molecule("carbon_dioxide_1", (140, 300)), arrow("path_2", (180, 300), (300, 100))],
    "g5": [arrow("path_1", (300, -300), (110, -10)), molecule("carbon_dioxide_1", (105, -10)),
           arrow("path_2", (100, -10), (100, -200))],
    "g6": [molecule("methane_1", (10, 10))],
}
EXPECTED = {  # n_htm, n_ht, n_htm_ht_diff_pos, n_ht_diff_pos, n_ht_diff_neg, verdict
    "g1": (1, 0, 1, 1, 1, "accept"),
    "g2": (0, 1, 0, 1, 1, "reject"),
    "g3": (0, 0, 0, 1, 1, "reject"),
    "g4": (0, 0, 0, 1, 1, "reject"),
    "g5": (1, 0, 0, 1, 1, "reject"),
    "g6": (0, 0, 0, 0, 0, "reject"),
}


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for user, objs in CASES.items():
        for i, obj in enumerate(objs):
            rows.append((user, f"sub-{user}", f"2019-03-01 10:00:0{i}.000", "right", *obj))
    # a duplicate delivery, an older submission and a left-panel row must not change anything
    rows.append(("g1", "sub-g1", "2019-03-01 10:00:00.000", "right", *A1))
    rows.append(("g1", "old-g1", "2019-02-01 10:00:00.000", "right", *A1))
    rows.append(("g1", "sub-g1", "2019-03-01 10:00:09.000", "left", *A1))
    return spark.createDataFrame(rows, SCHEMA)


def test_structural_features(events):
    feats = {r[G.USER]: r for r in system.structural_features(G.latest_objects(events)).collect()}
    for user, exp in EXPECTED.items():
        r = feats[user]
        assert (r["n_htm"], r["n_ht"], r["n_htm_ht_diff_pos"], r["n_ht_diff_pos"], r["n_ht_diff_neg"]) == exp[:5], user
    verdicts = {r[G.USER]: r["verdict"] for r in system.deflection_verdicts(G.latest_objects(events)).collect()}
    assert verdicts == {u: e[5] for u, e in EXPECTED.items()}


def test_summary_features_of_correct_diagram(events):
    pts = G.object_points(G.latest_objects(events)).where(F.col(G.USER) == "g1")
    r = system.summary_features(pts).collect()[0]
    assert (r["n"], r["n_item"], r["n_head"], r["n_tail"], r["n_molecule"], r["n_path"], r["n_carbon"]) == \
        (5, 3, 2, 2, 1, 4, 1)
    assert r["mean_x"] == pytest.approx(143) and r["mean_y"] == pytest.approx(221)
    assert r["x_range"] == pytest.approx(200) and r["y_range"] == pytest.approx(205)
    assert r["c_max"] == pytest.approx(427.8142, abs=1e-4) and r["c_mean"] == pytest.approx(263.2299, abs=1e-4)


def test_chain_is_not_one_group(events):
    pts = G.object_points(G.latest_objects(events)).where(F.col(G.USER) == "g4")
    groups = G.location_groups(G.neighbour_sets(G.near_pairs(pts))).collect()
    assert len(groups) == 5


def test_rounding_at_the_radius(spark):
    df = spark.createDataFrame([(42.0, 27.0), (47.0, 17.0)], "dx double, dy double")
    assert [r[0] for r in df.select(G.is_near(F.col("dx"), F.col("dy"))).collect()] == [True, False]


def test_near_pairs_match_brute_force(spark, sf001):
    pts = system.latest_points(spark, sf001)
    grid = G.near_pairs(pts).groupBy(G.USER, G.SUB).count().collect()
    p = pts.alias("p")
    q = pts.select(*[F.col(c).alias(f"q_{c}") for c in pts.columns])
    brute = p.join(q, (F.col(G.USER) == F.col(f"q_{G.USER}")) & F.col(G.SUB).eqNullSafe(F.col(f"q_{G.SUB}"))) \
        .where(((F.col("pid_a") == F.col("q_pid_a")) & (F.col("pid_b") == F.col("q_pid_b")))
               | G.is_near(F.col("x_axis") - F.col("q_x_axis"), F.col("y_axis") - F.col("q_y_axis")))
    assert sorted(grid) == sorted(brute.groupBy(G.USER, G.SUB).count().collect())
    counts = [r["count"] for r in grid]
    assert all(c >= 1 for c in counts)


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    for job in (system.system_summary_features, system.system_deflection_rule):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fingerprint_groups_equal_exact_groups(spark, folder):
    pts = system.latest_points(spark, f"{os.environ['TEST_DATA_DIR']}/{folder}")
    pairs = G.near_pairs(pts)
    cols = [G.USER, G.SUB, "pid_a", "pid_b"]

    def labelled(exact):
        nb = G.neighbour_sets(pairs, exact=exact)
        w = Window.partitionBy(G.USER, G.SUB, "neighbours")
        return nb.select(*cols, F.min(F.struct("pid_a", "pid_b")).over(w).alias("rep"))

    def rows(exact):
        return sorted(labelled(exact).collect(), key=lambda r: tuple("" if v is None else str(v) for v in r))

    assert rows(False) == rows(True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_site_groups_equal_exact_point_groups(spark, folder):
    pts = system.latest_points(spark, f"{os.environ['TEST_DATA_DIR']}/{folder}")
    exact = G.group_structure(G.location_groups(G.neighbour_sets(G.near_pairs(pts), exact=True)))
    sites = G.group_structure(G.site_location_groups(G.site_neighbourhoods(G.point_sites(pts))))

    def rows(df):
        return sorted(df.collect(), key=lambda r: tuple("" if v is None else str(v) for v in r))

    assert rows(sites) == rows(exact)
    per_point = G.neighbour_sets(G.near_pairs(pts)).groupBy(G.USER, G.SUB).agg(
        F.count("*").alias("n_points"), F.sum("n_neighbours").alias("n_pairs"))
    per_site = G.site_neighbourhoods(G.point_sites(pts)).groupBy(G.USER, G.SUB).agg(
        F.sum("n_members").alias("n_points"),
        F.sum(F.col("n_members") * F.col("n_neighbours")).alias("n_pairs"))
    assert rows(per_site) == rows(per_point)


def test_stacked_points_form_one_site(spark, events):
    stacked = [("g7", "sub-g7", f"2019-03-01 10:00:{i:02d}.000", "right", *molecule(f"methane_{i}", (5, 5)))
               for i in range(30)]
    stacked += [("g7", "sub-g7", "2019-03-01 10:01:00.000", "right", *molecule("methane_x", (5, 40)))]
    ev = spark.createDataFrame(stacked, SCHEMA)
    pts = G.object_points(G.latest_objects(ev))
    sites = G.site_neighbourhoods(G.point_sites(pts)).orderBy("y_axis").collect()
    assert [(r.n_members, r.n_neighbours) for r in sites] == [(30, 31), (1, 31)]
