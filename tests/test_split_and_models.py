"""Exact seeded split and boosted trees."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sketchgrade.operators.boosting import BoostedTrees, fit_items, load_models, predict_items, save_models
from sketchgrade.operators.split import assign_split, train_size


def test_train_size_rounds_half_to_even():
    assert [train_size(n, 0.7) for n in [1, 5, 10, 15, 25, 35, 45]] == [1, 4, 7, 10, 18, 24, 31]


@pytest.mark.parametrize("n", [1, 5, 15, 45, 1000])
def test_split_is_exact_and_stable(spark, n):
    df = spark.range(n).withColumnRenamed("id", "k")
    a = assign_split(df, ["k"])
    b = assign_split(df.repartition(7).orderBy(F.rand(3)), ["k"])
    train_a = {r.k for r in a.where("set = 'train'").collect()}
    train_b = {r.k for r in b.where("set = 'train'").collect()}
    assert len(train_a) == train_size(n, 0.7)
    assert train_a == train_b
    assert a.count() == n


def test_split_takes_the_smallest_hashes(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    got = {r.k for r in assign_split(df, ["k"]).where("set = 'train'").collect()}
    by_hash = sorted(range(5000), key=lambda k: int(hashlib.md5(f"123|{k}".encode()).hexdigest()[:15], 16))
    assert got == set(by_hash[:3500])


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        a, b = rnd.choice("xyz"), rnd.choice("pq")
        label = "accept" if a == "x" else ("ignore" if b == "q" else "reject")
        if rnd.random() < 0.1:
            label = rnd.choice(["accept", "reject", "ignore"])
        rows.append((i, a, b, label))
    return spark.createDataFrame(rows, "i int, a string, b string, label string")


def test_boosted_trees_learn_a_planted_rule(planted):
    train, test = planted.where("i < 2100"), planted.where("i >= 2100")
    model = BoostedTrees(["a", "b"], "label", ["accept", "reject", "ignore"], trials=3).fit(train)
    out = model.transform(test)
    acc = out.select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    majority = max(r["count"] for r in test.groupBy("label").count().collect()) / test.count()
    assert acc > majority + 0.2
    assert model.trees and all(alpha > 0 for _, alpha in model.trees)


def test_unseen_categories_still_predict(spark, planted):
    model = BoostedTrees(["a", "b"], "label", ["accept", "reject", "ignore"], trials=2).fit(planted)
    new = spark.createDataFrame([(1, "w", "r"), (2, None, None)], "i int, a string, b string")
    assert all(r["predicted"] in ("accept", "reject", "ignore") for r in model.transform(new).collect())


def test_numeric_features(spark):
    rnd = random.Random(3)
    rows = [(float(x), float(rnd.random()), "accept" if x > 50 else "reject") for x in range(100)] * 5
    df = spark.createDataFrame(rows, "x double, noise double, label string")
    model = BoostedTrees(["x", "noise"], "label", ["accept", "reject"], trials=5, categorical=False).fit(df)
    out = model.transform(df)
    assert out.where(F.col("predicted") != F.col("label")).count() == 0


def test_model_confusion_agrees_with_study(spark, sf001):
    from sketchgrade.plans import study
    cells = study.impact_model_confusion(spark, sf001).collect()
    scores = {(r["item"], r["scorer"]): r for r in study.impact_scoring_study(spark, sf001).collect()}
    totals, agree = {}, {}
    for c in cells:
        key = (c["item"], c["scorer"])
        totals[key] = totals.get(key, 0) + c["n"]
        agree[key] = agree.get(key, 0) + (c["n"] if c["predicted"] == c["actual"] else 0)
    assert len(cells) == 8 * 2 * 4
    for key, n in totals.items():
        s = scores[key]
        if n == s["n_test"]:
            assert agree[key] / n == pytest.approx(s["accuracy"])
        else:
            assert n < s["n_test"]


def test_stored_models_give_the_same_verdicts(spark, planted, tmp_path):
    levels = {"a": list("xyz"), "b": list("pq")}
    models = fit_items(planted, {"one": "label", "two": "b"}, ["a", "b"], ["accept", "reject", "ignore"], levels=levels)
    save_models(spark, models, f"{tmp_path}/models")
    new = planted.select("a", "b").distinct().union(spark.createDataFrame([("?", None)], "a string, b string"))
    before = sorted(predict_items(new, models).collect(), key=str)
    assert before == sorted(predict_items(new, load_models(spark, f"{tmp_path}/models")).collect(), key=str)
    assert {r.model_one for r in before if r.a == "x"} == {"accept"}
    assert {r.model_two for r in before} == {"accept"}  # no row has a label for it


def test_reports_follow_from_their_counts(spark, sf001):
    from sketchgrade.plans import study
    rows = study.model_reports(spark, sf001).collect()
    assert len(rows) == len({(r.task, r["item"], r.scorer) for r in rows}) == 26
    for r in rows:
        n = {(c.predicted, c.actual): c.n for c in r.confusion}
        assert len(n) == (9 if r.task == "molecule" else 4) and r.n_test == sum(n.values())
        if r.n_test:
            assert r.accuracy == pytest.approx(sum(c for (p, a), c in n.items() if p == a) / r.n_test)
            assert r.acc_lower <= r.accuracy <= r.acc_upper


def test_all_work_gets_verdicts(spark, odd):
    from sketchgrade.plans import impacts, study, system
    rows = study.stored_model_scores(spark, odd).collect()
    assert len({r[:4] for r in rows}) == len(rows) and all(r.verdict for r in rows)
    count = {task: sum(r.task == task for r in rows) for task in ("molecule", "impacts", "system")}
    assert count == {"molecule": 4 * spark.read.parquet(f"{odd}/molecule_events.parquet").count(),
                     "impacts": 8 * impacts.latest_saves(spark, odd).count(),
                     "system": system.canvas_latest_submission(spark, odd).count()}


def test_rules_describe_the_models(spark, odd):
    """Every graded row meets one rule per round; the rules' row counts and verdicts are the models'."""
    from sketchgrade.plans import study
    rules = study.fitted_model_rules(spark, odd)  # compares verdicts on held-out rows itself
    counts = rules.groupBy("task", "item", "round").agg(F.sum("n_train").alias("n")).collect()
    assert {r.task for r in counts} == {"molecule", "impacts", "system"}
    for task in study.TASKS:
        split = task.split(spark, odd)
        train = split.where("set = 'train'")
        for item, (_, label) in task.items.items():
            n = train.where(F.col(label).isin(task.classes)).count()
            assert {r.n for r in counts if (r.task, r["item"]) == (task.name, item)} <= {n}
    use = study.model_feature_use(spark, odd).collect()
    assert use and all(r.n_train > 0 for r in use)


def test_numeric_rules(spark):
    rows = [(float(x) if x % 7 else None, "accept" if x > 50 or x % 7 == 0 else "reject") for x in range(100)] * 5
    df = spark.createDataFrame(rows, "x double, label string")
    model = BoostedTrees(["x"], "label", ["accept", "reject"], trials=2, categorical=False).fit(df)
    for r in model.transform(df).distinct().collect():
        met = [rule for rule in model.rules() if all(
            c["missing"] if r.x is None else (c["above"] is None or r.x > c["above"]) and (c["up_to"] is None or r.x <= c["up_to"])
            for c in rule["conditions"])]
        assert len(met) == len(model.trees)
        assert max(met, key=lambda rule: rule["vote"])["verdict"] == r.predicted
