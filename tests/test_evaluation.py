"""Agreement metrics on a confusion table with known statistics."""

import pytest

from sketchgrade.functions import stats
from sketchgrade.operators import evaluation as E


@pytest.fixture(scope="module")
def pairs(spark):
    cells = [("accept", "accept", 40), ("accept", "reject", 5), ("reject", "accept", 10), ("reject", "reject", 45)]
    rows = [("x", p, a) for p, a, n in cells for _ in range(n)]
    rows += [("x", None, "accept"), ("x", "accept", None), ("x", "maybe", "accept")]
    return spark.createDataFrame(rows, "item string, predicted string, actual string")


def test_confusion_and_metrics(pairs):
    cm = E.confusion_counts(pairs, ["accept", "reject"], by=["item"])
    assert sum(r["n"] for r in cm.collect()) == 100
    m = E.binary_metrics(E.binary_cells(cm, by=["item"])).collect()[0]
    assert m["accuracy"] == pytest.approx(0.85)
    assert m["no_information_rate"] == pytest.approx(0.5)
    assert m["kappa"] == pytest.approx(0.7)
    assert m["sensitivity"] == pytest.approx(0.8)
    assert m["specificity"] == pytest.approx(0.9)
    assert m["ppv"] == pytest.approx(0.8889, abs=1e-4)
    assert m["npv"] == pytest.approx(0.8182, abs=1e-4)
    assert m["f1"] == pytest.approx(0.8421, abs=1e-4)


def test_accuracy_tests(pairs):
    cm = E.confusion_counts(pairs, ["accept", "reject"], by=["item"])
    t = E.binary_tests(E.binary_cells(cm, by=["item"]), by=["item"]).collect()[0]
    assert t["acc_lower"] == pytest.approx(0.7647, abs=1e-4)
    assert t["acc_upper"] == pytest.approx(0.9135, abs=1e-4)
    assert t["mcnemar_stat"] == pytest.approx(1.0667, abs=1e-4)
    assert t["mcnemar_p"] == pytest.approx(0.3017, abs=1e-4)
    assert t["p_vs_nir"] < 1e-10


def test_class_never_predicted(spark):
    rows = [("x", "reject", "accept")] * 3 + [("x", "reject", "reject")] * 2
    df = spark.createDataFrame(rows, "item string, predicted string, actual string")
    cm = E.confusion_counts(df, ["accept", "reject"], by=["item"])
    cells = {(r["predicted"], r["actual"]): r["n"] for r in cm.collect()}
    assert cells[("accept", "accept")] == 0 and cells[("accept", "reject")] == 0
    m = E.binary_metrics(E.binary_cells(cm, by=["item"])).collect()[0]
    assert m["ppv"] is None and m["sensitivity"] == 0.0


def test_three_class_kappa(spark):
    rows = [("x", c, c) for c in ["accept", "reject", "ignore"] for _ in range(10)] + [("x", "accept", "ignore")] * 5
    df = spark.createDataFrame(rows, "item string, predicted string, actual string")
    m = E.overall_metrics(E.confusion_counts(df, ["accept", "reject", "ignore"], by=["item"]), by=["item"]).collect()[0]
    po, pe = 30 / 35, (15 * 10 + 10 * 10 + 10 * 15) / 35 ** 2
    assert m["n"] == 35 and m["accuracy"] == pytest.approx(po)
    assert m["kappa"] == pytest.approx((po - pe) / (1 - pe))
    assert m["no_information_rate"] == pytest.approx(15 / 35)


def test_tail_helpers():
    assert stats.binom_upper_tail(0, 10, 0.3) == 1.0
    assert stats.binom_upper_tail(10, 10, 0.5) == pytest.approx(0.5 ** 10)
    assert stats.chi2_sf_1df(3.841458820694124) == pytest.approx(0.05, abs=1e-9)
    lo, hi = stats.clopper_pearson(0, 10)
    assert lo == 0.0 and hi == pytest.approx(0.30850, abs=1e-4)


def test_class_metrics_and_symmetry(pairs):
    cm = E.confusion_counts(pairs, ["accept", "reject"], by=["item"])
    rows = {r["class"]: r for r in E.class_metrics(cm, by=["item"]).collect()}
    assert rows["accept"]["sensitivity"] == pytest.approx(0.8)
    assert rows["accept"]["specificity"] == pytest.approx(0.9)
    assert rows["accept"]["prevalence"] == pytest.approx(0.5)
    assert rows["accept"]["detection_rate"] == pytest.approx(0.4)
    assert rows["accept"]["detection_prevalence"] == pytest.approx(0.45)
    assert rows["reject"]["sensitivity"] == pytest.approx(0.9)
    sym = E.symmetry_test(cm, by=["item"]).collect()[0]
    assert sym["symmetry_df"] == 1
    assert sym["symmetry_stat"] == pytest.approx(25 / 15)
    assert sym["symmetry_p"] == pytest.approx(stats.chi2_sf_1df(25 / 15))


def test_chi_square_tails():
    assert stats.chi2_sf(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi2_sf(7.814727903251178, 3) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi2_sf(30.0, 3) == pytest.approx(1.3800570312932e-06, rel=1e-6)
