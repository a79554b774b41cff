"""Rater agreement against a brute-force count over all rating pairs."""

import datetime as dt
import json
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from sketchgrade.plans.labels import rater_agreement_rows

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def record(i, task, account, answers, rater="r1"):
    text = answers if isinstance(answers, str) else json.dumps(answers)
    return (i, task, f"a1_{account}.png", text, None, rater, T0)


# Made-up rater records: several raters per account, a copy of one record,
# a skip, broken JSON, a null verdict, an account rated once and an item on
# which everybody agrees.
RECORDS = [
    record(1, "molecule", "s1", {"gas": "accept", "transfer": "accept"}),
    record(2, "molecule", "s1", {"gas": "accept", "transfer": "accept"}, "r2"),
    record(2, "molecule", "s1", {"gas": "accept", "transfer": "accept"}, "r2"),
    record(3, "molecule", "s1", {"gas": "reject", "transfer": "accept"}, "r3"),
    record(4, "molecule", "s2", {"gas": "reject", "transfer": "accept"}),
    record(5, "molecule", "s2", {"gas": "ignore", "transfer": None}, "r2"),
    record(6, "molecule", "s2", {"gas": "reject"}, "r3"),
    record(7, "molecule", "s3", {"gas": "accept", "transfer": "accept"}),
    record(8, "molecule", "s4", '"Skip"'),
    record(9, "molecule", "s4", "{not json"),
    record(10, "molecule", "s5", {"gas": "accept", "transfer": "accept"}),
    record(11, "molecule", "s5", {"gas": "accept", "transfer": "accept"}, "r2"),
    record(12, "system", "s1", {"deflection": "accept"}),
    record(13, "system", "s1", {"deflection": "reject"}, "r2"),
]
COLUMNS = "annotation_id long, task string, external_id string, label_json string, " \
          "agreement double, reviewed_by string, created_at timestamp"


def brute_force(records):
    ratings = defaultdict(list)
    for i, task, ext, text, *_ in {r[0]: r for r in records}.values():
        try:
            answers = json.loads(text)
        except ValueError:
            continue
        if not isinstance(answers, dict):
            continue
        account = ext.removesuffix(".png").split("_")[1]
        for item, verdict in answers.items():
            if verdict is not None:
                ratings[(task, item, account)].append(verdict)
    by_item = defaultdict(list)
    for (task, item, _), verdicts in ratings.items():
        if len(verdicts) >= 2:
            by_item[(task, item)].append(verdicts)
    out = {}
    for key, accounts in by_item.items():
        shares = []
        for verdicts in accounts:
            pairs = list(permutations(verdicts, 2))
            shares.append(sum(a == b for a, b in pairs) / len(pairs))
        observed = sum(shares) / len(shares)
        pooled = Counter(v for verdicts in accounts for v in verdicts)
        total = sum(pooled.values())
        expected = sum((c / total) ** 2 for c in pooled.values())
        kappa = (observed - expected) / (1 - expected) if expected < 1 else None
        out[key] = (len(accounts), total, len(pooled), observed, expected, kappa)
    return out


def test_matches_brute_force(spark):
    got = {(r.task, r.item): (r.n_accounts, r.n_ratings, r.n_verdicts, r.observed_agreement,
                              r.expected_agreement, r.kappa)
           for r in rater_agreement_rows(spark.createDataFrame(RECORDS, COLUMNS)).collect()}
    want = brute_force(RECORDS)
    assert got.keys() == want.keys() == {("molecule", "gas"), ("molecule", "transfer"),
                                         ("system", "deflection")}
    for key, row in want.items():
        assert got[key][:3] == row[:3]
        for a, b in zip(got[key][3:], row[3:]):
            assert (a is None and b is None) or a == pytest.approx(b)
    assert got[("molecule", "transfer")][5] is None
