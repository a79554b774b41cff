"""Streaming restarts, ingest re-runs, the label store and label parsing."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from sketchgrade.functions.timeparse import  parse_client_time
from sketchgrade.operators import geometry as G
from sketchgrade.operators.cleaning import normalize_headers
from sketchgrade.plans import label_store, labels, system
from sketchgrade.sources import annotations as A
from sketchgrade.sources.bucket_store import BucketStore
from sketchgrade.streaming import canvas as S

P = "body_result_extensions_"


@pytest.fixture(scope="module")
def arrivals(spark, sf001):
    """The small canvas table cut into three files by arrival time, in a fresh folder."""
    src = tempfile.mkdtemp(prefix="sketchgrade-arrivals-")
    ev = spark.read.parquet(f"{sf001}/canvas_events.parquet")
    cuts = ev.select(F.percentile_approx("stored_at", [0.33, 0.66])).first()[0]
    parts = [ev.where(F.col("stored_at") < cuts[0]),
             ev.where((F.col("stored_at") >= cuts[0]) & (F.col("stored_at") < cuts[1])),
             ev.where(F.col("stored_at") >= cuts[1])]
    return src, parts


def _expected_latest(ev):
    rows = (ev.where((F.col(P + "panel") == "right") & F.col("body_actor_account_name").isNotNull())
            .select("event_id", F.col("body_actor_account_name").alias(G.USER), F.col(P + "submission_id").alias(G.SUB),
                    parse_client_time("request_time").alias("ts"))
            .where(F.col("ts").isNotNull()).dropDuplicates(["event_id"]))
    ends = rows.groupBy(G.USER, G.SUB).agg(F.max("ts").alias("end_time"), F.count("*").alias("n_rows"))
    best = ends.groupBy(G.USER).agg(F.max("end_time").alias("end_time"))
    return ends.join(best, [G.USER, "end_time"], "left_semi").select(G.USER, G.SUB, "end_time", "n_rows")


def test_stream_restarts_without_double_counting(spark, arrivals, sf001):
    src, parts = arrivals
    root = tempfile.mkdtemp(prefix="sketchgrade-stream-")
    parts[0].write.parquet(f"{src}/part=0")
    parts[1].write.parquet(f"{src}/part=1")
    for _ in range(2):  # the second run has nothing new and must change nothing
        S.start_latest_submission(spark, src, f"{root}/store", f"{root}/ckpt", max_files_per_trigger=1)
        S.start_system_scores(spark, src, f"{root}/scores", f"{root}/ckpt2", max_files_per_trigger=1)
    parts[2].write.parquet(f"{src}/part=2")
    S.start_latest_submission(spark, src, f"{root}/store", f"{root}/ckpt", max_files_per_trigger=1)
    S.start_system_scores(spark, src, f"{root}/scores", f"{root}/ckpt2", max_files_per_trigger=1)
    full = spark.read.parquet(f"{sf001}/canvas_events.parquet")
    got = sorted(S.read_latest_submission(spark, f"{root}/store").collect())
    assert got == sorted(_expected_latest(full).collect())
    scores = sorted(S.read_system_scores(spark, f"{root}/scores").collect())
    assert scores == sorted(system.deflection_verdicts(G.latest_objects(full)).collect())


def test_files_may_arrive_in_any_order(spark, arrivals, sf001):
    """The newest file first, then one that repeats half of it, then the oldest."""
    _, parts = arrivals
    folder, root = (tempfile.mkdtemp(prefix="sketchgrade-order-") for _ in range(2))
    again = parts[2].where("event_id % 2 = 0").unionByName(parts[1])
    for i, part in enumerate([parts[2], again, parts[0]]):
        part.write.parquet(f"{folder}/part={i}")
        S.start_latest_submission(spark, folder, f"{root}/store", f"{root}/ckpt")
    full = spark.read.parquet(f"{sf001}/canvas_events.parquet")
    assert sorted(S.read_latest_submission(spark, f"{root}/store").collect()) == sorted(_expected_latest(full).collect())
    state = f"{root}/ckpt/state"
    assert not os.path.exists(state)  # no ids are kept in operator state


def _total(both):
    return both.groupBy("k").agg(F.sum("n").alias("n"))


def test_bucket_store_rewrites_only_touched_buckets(spark):
    root = tempfile.mkdtemp(prefix="sketchgrade-buckets-")
    store = BucketStore(spark, root, "k bigint, n bigint", ["k"], buckets=8)
    assert store.read().count() == 0
    store.merge(spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("n")), _total, batch=0)
    before = store.pointer()
    one = spark.createDataFrame([(5, 10)], "k int, n int")
    store.merge(one, _total, batch=1)
    after = store.pointer()
    assert sum(before["folders"][b] != after["folders"][b] for b in before["folders"]) == 1
    store.merge(one, _total, batch=1)  # replayed after a restart
    assert {r.k: r.n for r in store.read().collect()} == {k: 11 if k == 5 else 1 for k in range(100)}


def test_bucket_store_survives_a_crash_before_its_pointer(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="sketchgrade-buckets-")
    store = BucketStore(spark, root, "k bigint, n bigint", ["k"], buckets=4)
    rows = spark.range(20).select(F.col("id").alias("k"), F.lit(1).alias("n"))
    store.merge(rows, _total, batch=0)

    def fail(path, text):
        raise OSError("stopped")
    with monkeypatch.context() as patched:
        patched.setattr(store.files, "publish", fail)
        with pytest.raises(OSError):
            store.merge(rows, _total, batch=1)
    restarted = BucketStore(spark, root, "k bigint, n bigint", ["k"])
    assert restarted.read().agg(F.sum("n")).first()[0] == 20
    restarted.merge(rows, _total, batch=1)
    assert restarted.read().agg(F.sum("n")).first()[0] == 40


def test_header_collision_fails(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id int, `Left Gas` string, body_result_extensions_left_gas string")
    with pytest.raises(ValueError):
        normalize_headers(df)


# Rater records below are made up for the test.
RECORDS = [
    (1, "impacts", "a1_u1.png", '{"transfer": "accept", "ice": "ignore"}', 1.0, "r1", "2019-07-01 00:00:00"),
    (1, "impacts", "a1_u1.png", '{"transfer": "accept", "ice": "ignore"}', 1.0, "r1", "2019-07-01 00:00:00"),
    (2, "impacts", "a1_u2.png", '{"transfer": "accept"}', 0.5, "r1", "2019-07-02 00:00:00"),
    (3, "impacts", "a1_u2.png", '{"transfer": "reject"}', 0.5, "r2", "2019-07-03 00:00:00"),
    (4, "impacts", "a1_u3.png", '"Skip"', None, "r2", "2019-07-04 00:00:00"),
    (5, "impacts", "nokey.png", '{"transfer": "reject"}', 1.0, "r1", "2019-07-05 00:00:00"),
    (6, "impacts", "a1_upng.png", '{"transfer": "Accept"', 1.0, "r1", "2019-07-06 00:00:00"),
    (7, "impacts", "a1_u2.png", '{"transfer": "accept", "ice": "reject"}', 0.5, "r1", "2019-07-09 00:00:00"),
]
SCHEMA = ("annotation_id long, task string, external_id string, label_json string, agreement double, "
          "reviewed_by string, created_at string")


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(RECORDS, SCHEMA).withColumn("created_at", F.to_timestamp("created_at"))


def test_record_parsing(records):
    parsed = {r.annotation_id: r for r in A.parse_records(A.distinct_records(records)).collect()}
    assert len(parsed) == 7
    assert parsed[4].is_skip and parsed[4].is_valid and not parsed[4].is_object
    assert not parsed[6].is_valid
    assert parsed[5].user_business_key is None and parsed[5].activity_business_key == "nokey.png"


# Label texts made up for the test: (text, valid, an answer object).
TEXTS = [
    ('{"a": "x"}', True, True), (' {"a": "x", "b": null} ', True, True), ("{}", True, True), ('"Skip"', True, False),
    ("17", True, False), ("null", True, False), ('["a"]', True, False), ('{"a": "x"}]', False, False), ('{"a": NaN}', False, False),
    ("NaN", False, False), ("{'a': 'x'}", False, False), ('{"a": "x"', False, False), ("", False, False), ('"a", "b"', False, False),
    ('{"a": "x", "a": "y"}', True, True),
]


def test_only_json_is_valid(spark):
    rows = [(i, "impacts", f"a1_u{i}.png", text, 1.0, "r", "2019-07-01 00:00:00") for i, (text, _, _) in enumerate(TEXTS)]
    records = spark.createDataFrame(rows, SCHEMA)
    parsed = {r.annotation_id: (r.label_json, r.is_valid, r.is_object) for r in A.parse_records(records).collect()}
    assert [parsed[i] for i in range(len(TEXTS))] == TEXTS
    kept = {r.external_id: r.item_answers for r in labels.label_answers(records).collect()}
    assert kept["a1_u14.png"] == {"a": "y"}  # the last value of a repeated key
    assert len(kept) == 5 and labels.unreadable_records(records).count() == sum(not valid for _, valid, _ in TEXTS)


def test_impact_labels(records):
    rows = labels.impact_label_rows(records).collect()
    assert len(rows) == 5
    assert {r.user_business_key for r in rows} == {"u1", "u2", None}
    assert [r.ice for r in rows if r.user_business_key == "u1"] == ["reject"]


def test_label_store_merges_in_any_order(spark, records):
    whole = tempfile.mkdtemp(prefix="sketchgrade-store-")
    label_store.merge_batch(spark, whole, records)
    a, b = records.where("annotation_id <= 3"), records.where("annotation_id > 3")
    for order in ((a, b), (b, a)):
        store = tempfile.mkdtemp(prefix="sketchgrade-store-")
        for batch in order:
            label_store.merge_batch(spark, store, batch)
        version = label_store.merge_batch(spark, store, order[0])
        assert version == 1
        assert sorted(label_store.read_store(spark, store).collect()) == \
            sorted(label_store.read_store(spark, whole).collect())
    kept = {(r.user_business_key, r.reviewed_by): r.annotation_id
            for r in label_store.read_store(spark, whole).collect()}
    assert kept == {("u1", "r1"): 1, ("u2", "r1"): 7, ("u2", "r2"): 3}


def test_approximate_students_are_exact_when_small(spark, odd):
    from sketchgrade.plans import audits
    approx = {(r.task, r.day): r.approx_students for r in audits.approx_daily_students(spark, odd).collect()}
    exact = {(r.task, r.day): r.n_students for r in audits.daily_activity(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_daily_active_stream_matches_batch(spark, arrivals, sf001):
    src, parts = arrivals
    folder = tempfile.mkdtemp(prefix="sketchgrade-daily-")
    root = tempfile.mkdtemp(prefix="sketchgrade-daily-run-")
    parts[0].write.parquet(f"{folder}/part=0")
    S.start_daily_active(spark, folder, f"{root}/store", f"{root}/ckpt", max_files_per_trigger=1)
    parts[1].unionByName(parts[2]).write.parquet(f"{folder}/part=1")
    S.start_daily_active(spark, folder, f"{root}/store", f"{root}/ckpt", max_files_per_trigger=1)
    full = spark.read.parquet(f"{sf001}/canvas_events.parquet").dropDuplicates(["event_id"])
    timed = full.select("body_actor_account_name", "stored_at",
                        parse_client_time("request_time").alias("ts")).where(F.col("ts").isNotNull())
    day = F.to_date("ts")
    on_time = timed.where(F.col("stored_at") < F.date_add(day, 8).cast("timestamp"))
    want = on_time.groupBy(day.alias("day")).agg(F.count("*").alias("n_events"),
                                                 F.count_distinct("body_actor_account_name").alias("n_students"))
    assert sorted(S.read_daily_active(spark, f"{root}/store").collect()) == sorted(want.collect())
    quarantined = spark.read.parquet(f"{root}/store/quarantine").count()
    assert quarantined == full.count() - on_time.count()
