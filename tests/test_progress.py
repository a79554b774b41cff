"""Reports over all tasks against plain Python, on the small tables and on rows made up here."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from sketchgrade.plans import impacts, labels, molecule, progress, system


def test_attempts_count_earlier_ends(spark):
    rng = random.Random(2)
    start = dt.datetime(2019, 1, 7)
    rows = [(rng.choice("abc"), start + dt.timedelta(hours=rng.randrange(90))) for _ in range(200)]
    got = progress.number_attempts(spark.createDataFrame(rows, "account string, end timestamp")).collect()
    want = Counter((a, e, 1 + sum(b == a and f < e for b, f in rows)) for a, e in rows)
    assert Counter((r.account, r.end, r.attempt) for r in got) == want


def test_first_attempts_are_the_accounts(spark, sf001):
    rows = {(r.task, r["item"], r.attempt): r for r in progress.attempt_progress(spark, sf001).collect()}
    events = impacts.normalized_events(spark, sf001).select(impacts.ACCOUNT, "submission_id", impacts.TIME).dropna().collect()
    ends = defaultdict(dict)
    for account, submission, time in events:
        ends[account][submission] = max(time, ends[account].get(submission, time))
    firsts = sum(sum(e == min(s.values()) for e in s.values()) for s in ends.values())
    assert all(rows["impacts", item, 1].n_submissions == firsts for item in progress.IMPACT_VERDICTS)
    assert all(r.n_accept <= r.n_submissions for r in rows.values())
    assert sum(r.n_submissions for k, r in rows.items() if k[:2] == ("impacts", "ice")) == sum(map(len, ends.values()))


@pytest.fixture(scope="module")
def scorecard(spark, odd):
    return {(r.user_business_key, r.task, r["item"]): r for r in progress.student_scorecard(spark, odd).collect()}


def test_scorecard_counts_the_verdicts(spark, odd, scorecard):
    want = Counter()
    for r in molecule.scored_events(spark, odd).collect():
        want.update({(r.user_business_key, "molecule", i, r[f"{i}_rule"]): 1 for i in molecule.ITEMS})
    for r in impacts.scored_saves(spark, odd).collect():
        want.update({(r[impacts.ACCOUNT], "impacts", i, r[c]): 1 for i, c in progress.IMPACT_VERDICTS.items()})
    for r in system.system_deflection_rule(spark, odd).collect():
        want[r.user_business_key, "system", "deflection", r.verdict] += 1
    want = {k: n for k, n in want.items() if k[0] is not None}
    for verdict in ("accept", "reject", "ignore"):
        assert {k: r[f"n_{verdict}"] for k, r in scorecard.items() if r[f"n_{verdict}"]} == \
            {k[:3]: n for k, n in want.items() if k[3] == verdict}
    total = Counter()
    for k, n in want.items():
        total[k[:3]] += n
    assert {k: r.n_work for k, r in scorecard.items()} == total


def test_review_queue_lists_grades_without_support(spark, odd, scorecard):
    human = defaultdict(set)
    for task, rows, items in (("molecule", labels.molecule_labels, molecule.ITEMS), ("impacts", labels.impact_labels, impacts.R.IMPACT_ITEMS),
                              ("system", labels.system_labels, ["deflection"])):
        for r in rows(spark, odd).collect():
            for i in items:
                if r[i] in ("accept", "reject") or (r[i] == "ignore" and task == "molecule"):
                    human[r.user_business_key, task, i].add(r[i])
    rules = {k: {v for v in ("accept", "reject", "ignore") if r[f"n_{v}"]} for k, r in scorecard.items()}
    want = {k: (sorted(v), sorted(human[k])) for k, v in rules.items() if v and human.get(k) and not v & human[k]}
    got = {(r.user_business_key, r.task, r["item"]): (r.rule_verdicts, r.human_verdicts)
           for r in progress.label_review_queue(spark, odd).collect()}
    assert got == want and got


def test_kappa_of_two_raters(spark, tmp_path):
    # invented grades: 40 and 45 agree, 5 and 10 do not; one rater graded alone
    pairs = [("accept", "accept")] * 40 + [("accept", "reject")] * 5 + [("reject", "accept")] * 10 + [("reject", "reject")] * 45
    rows = [(2 * i + j, "system", f"a31_u{i}.png", json.dumps({"deflection": v, "other": None}), 1.0, "xy"[j], dt.datetime(2019, 7, 1))
            for i, pair in enumerate(pairs) for j, v in enumerate(pair)]
    rows += [rows[0], (900, "system", "a31_u900.png", '{"deflection": "accept"}', 1.0, "z", dt.datetime(2019, 7, 1)),
             (901, "system", "a31_u0.png", '{"deflection": "reject"}', 1.0, None, dt.datetime(2019, 7, 1))]
    spark.createDataFrame(rows, "annotation_id bigint, task string, external_id string, label_json string, agreement double, "
                                "reviewed_by string, created_at timestamp").write.parquet(f"{tmp_path}/annotations.parquet")
    row, = progress.rater_pair_kappa(spark, str(tmp_path)).collect()
    assert (row.task, row.rater_a, row.rater_b, row.n) == ("system", "x", "y", 100)
    assert row.agreement == pytest.approx(0.85) and row.kappa == pytest.approx(0.7)
