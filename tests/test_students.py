"""Folds of whole accounts and standard errors over accounts, on rows made up here."""

import random

import numpy as np
import pytest

from sketchgrade.plans import students

SCHEMA = "task string, item string, user_business_key string, predicted string, actual string, n bigint"


def test_accounts_stay_in_one_fold(spark):
    rng = random.Random(1)
    rows = [(f"u{i}", j) for i in range(997) for j in range(rng.randint(1, 4))] + [("demo", j) for j in range(5000)]
    folds = {}
    for r in students.with_account_folds(spark.createDataFrame(rows, "user_business_key string, j int")).collect():
        folds.setdefault(r.user_business_key, set()).add(r.fold)
    assert all(len(f) == 1 for f in folds.values())
    sizes = np.bincount([next(iter(f)) for f in folds.values()])
    assert len(sizes) == students.FOLDS and sizes.max() - sizes.min() <= 6


def test_standard_errors_agree_with_drawing_accounts(spark):
    rng = random.Random(2)
    cells = []
    for i in range(150):
        good = rng.random()  # one student's saves are alike
        for predicted, actual in (("accept", "accept"), ("accept", "reject"), ("reject", "reject")):
            n = sum((rng.random() < good) == (predicted == actual) for _ in range(rng.randint(0, 12)))
            if n:
                cells.append(("t", "i", f"u{i}", predicted, actual, n))
    found = students.drawn_again(spark.createDataFrame(cells, SCHEMA)).first()
    accounts = sorted({c[2] for c in cells})
    table = np.zeros((len(accounts), 2, 2))
    for _, _, account, predicted, actual, n in cells:
        table[accounts.index(account), int(predicted == "accept"), int(actual == "accept")] += n

    def figures(t):
        n, same = t.sum(), np.trace(t)
        expected = (t.sum(0) * t.sum(1)).sum() / n**2
        return same / n, (same / n - expected) / (1 - expected)
    assert (found.accuracy, found.kappa) == pytest.approx(figures(table.sum(0)))
    draws = np.random.default_rng(3).integers(0, len(accounts), (4000, len(accounts)))
    errors = np.std([figures(table[d].sum(0)) for d in draws], axis=0)
    assert (found.accuracy_se, found.kappa_se) == pytest.approx(errors, rel=0.15)


def test_every_labelled_row_is_tested_once(spark, odd):
    rows = students.unseen_student_study(spark, odd).collect()
    assert len(rows) == 26 == len({r[:3] for r in rows})
    by = {r[:3]: r for r in rows}
    for (task, item, scorer), r in by.items():
        other = by[task, item, "rule"]
        assert (r.n_test, r.n_students, r.no_information_rate) == (other.n_test, other.n_students, other.no_information_rate)
    uncertain = students.rule_agreement_uncertainty(spark, odd).collect()
    assert len(uncertain) == 13 and all(r.n_students <= r.n for r in uncertain)
