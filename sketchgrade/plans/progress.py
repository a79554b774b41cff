"""Reports on students' work over all tasks, and on grades worth a second look."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeparse import parse_client_time, utc_date
from ..operators import evaluation as E
from ..operators import geometry as G
from ..operators import rubric as R
from ..sources import annotations as A
from ..sources.tables import annotations as read_annotations
from ..sources.tables import canvas_events
from . import impacts, label_store, labels, molecule, system

IMPACT_VERDICTS = {item: f"{item}_correct" for item in R.IMPACT_ITEMS} | {"all_correct": "all_correct"}


def _long(task: str, verdicts: dict[str, Column | str]) -> list[Column]:
    """The task and one (item, verdict) row per entry."""
    return [F.lit(task).alias("task"), F.inline(F.array(*[
        F.struct(F.lit(item).alias("item"), (F.col(v) if isinstance(v, str) else v).alias("verdict"))
        for item, v in verdicts.items()]))]


# ---------------------------------------------------------------- scorecard

def student_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the rules judge each student's work, per task and item.

    Every molecule event, every latest impacts save and every latest canvas
    submission is a piece of work; the counts combine before the shuffle, so
    a shared account is no burden.
    """
    user = F.col("user_business_key")
    parts = [
        molecule.scored_events(spark, data_dir).select(user, *_long("molecule", {i: f"{i}_rule" for i in molecule.ITEMS})),
        impacts.scored_saves(spark, data_dir).select(
            F.col(impacts.ACCOUNT).alias("user_business_key"), *_long("impacts", IMPACT_VERDICTS)),
        system.deflection_verdicts(system.latest_objects(spark, data_dir)).select(user, *_long("system", {"deflection": "verdict"})),
    ]
    return (reduce(DataFrame.union, parts).where(user.isNotNull()).groupBy("user_business_key", "task", "item")
            .agg(F.count("*").alias("n_work"), *[F.count_if(F.col("verdict") == v).alias(f"n_{v}")
                                                 for v in ("accept", "reject", "ignore")]))


def label_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and items whose human verdicts and rule verdicts have nothing in common."""
    records = read_annotations(spark, data_dir)
    user = F.col("user_business_key")
    human = reduce(DataFrame.union, [
        labels.molecule_label_rows(records).select(user, *_long("molecule", {i: i for i in molecule.ITEMS})),
        labels.impact_label_rows(records).select(user, *_long("impacts", {i: i for i in R.IMPACT_ITEMS})),
        labels.system_label_rows(records).select(user, *_long("system", {"deflection": "deflection"}))])
    usable = F.col("verdict").isin("accept", "reject") | ((F.col("verdict") == "ignore") & (F.col("task") == "molecule"))
    graded = (human.where(user.isNotNull() & usable).groupBy("user_business_key", "task", "item")
              .agg(F.array_sort(F.collect_set("verdict")).alias("human_verdicts")))
    given = F.array_compact(F.array(*[F.when(F.col(f"n_{v}") > 0, F.lit(v)) for v in ("accept", "ignore", "reject")]))
    judged = student_scorecard(spark, data_dir).select("user_business_key", "task", "item", given.alias("rule_verdicts"))
    return (judged.where(F.size("rule_verdicts") > 0).join(graded, ["user_business_key", "task", "item"])
            .where(~F.arrays_overlap("rule_verdicts", "human_verdicts")))


# ---------------------------------------------------------------- attempts

def number_attempts(submissions: DataFrame) -> DataFrame:
    """Add ``attempt``: 1 plus the account's submissions with an earlier ``end``.

    Submissions are counted by day first and ranked within a day, so that no
    task has to order all submissions of one account.
    """
    rows = submissions.withColumn("__day", utc_date("end"))
    days = Window.partitionBy("account").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("account", "__day").agg(F.count("*").alias("__n"))
              .select("account", "__day", F.coalesce(F.sum("__n").over(days), F.lit(0)).alias("__before")))
    within = F.rank().over(Window.partitionBy("account", "__day").orderBy("end"))
    return rows.join(before, ["account", "__day"]).withColumn("attempt", F.col("__before") + within).drop("__day", "__before")


def _canvas_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canvas submission with a valid time: account, end and the deflection verdict."""
    rows = G.project_right_panel(canvas_events(spark, data_dir)).where(F.col(G.USER).isNotNull() & F.col(G.SUB).isNotNull())
    ends = rows.groupBy(G.USER, G.SUB).agg(F.max(parse_client_time("request_time")).alias("end")).where("end is not null")
    verdicts = system.deflection_verdicts(rows)
    return ends.join(verdicts, [G.USER, G.SUB]).select(
        F.col(G.USER).alias("account"), "end", F.struct((F.col("verdict") == "accept").alias("deflection")).alias("accepted"))


def _impact_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impacts submission: account, end and the items that all rows at its end accept."""
    keys = [impacts.ACCOUNT, "submission_id"]
    rows = impacts.normalized_events(spark, data_dir).select(*keys, impacts.TIME, *R.IMPACT_PANEL_COLUMNS).dropna(subset=[*keys, impacts.TIME])
    states = (rows.transform(R.impact_panel_features).transform(R.impact_rules).groupBy(*keys, impacts.TIME)
              .agg(F.struct(*[F.min(F.col(c) == "accept").alias(item) for item, c in IMPACT_VERDICTS.items()]).alias("states")))
    return (states.groupBy(*keys).agg(F.max(impacts.TIME).alias("end"), F.max_by("states", impacts.TIME).alias("accepted"))
            .select(F.col(impacts.ACCOUNT).alias("account"), "end", "accepted"))


def attempt_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many first, second and later submissions the rules accept, per item."""
    def counts(task: str, submissions: DataFrame, items: list[str]) -> DataFrame:
        return (number_attempts(submissions).select("attempt", *_long(task, {i: F.col("accepted")[i] for i in items}))
                .groupBy("task", "item", "attempt").agg(F.count("*").alias("n_submissions"), F.count_if("verdict").alias("n_accept")))

    return counts("system", _canvas_attempts(spark, data_dir), ["deflection"]).union(
        counts("impacts", _impact_attempts(spark, data_dir), list(IMPACT_VERDICTS)))


# ---------------------------------------------------------------- raters

def rater_pair_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's kappa of every two raters over the accounts and items both graded.

    A rater's newest record of an account counts, so an account joins at most
    as many grades per item as there are raters.
    """
    kept = label_store.newest_per_key(label_store.store_rows(read_annotations(spark, data_dir))).where("reviewed_by is not null")
    answers = kept.withColumn("answers", F.from_json("label_json", A.ANSWER_MAP))
    grades = answers.select("task", "user_business_key", F.col("reviewed_by").alias("rater"), F.inline(F.transform(
        F.array_distinct(F.map_keys("answers")),
        lambda item: F.struct(item.alias("item"), F.try_element_at("answers", item).alias("verdict"))))).where("verdict is not null")
    subject = ["task", "user_business_key", "item"]
    first = grades.select(*subject, F.col("rater").alias("rater_a"), F.col("verdict").alias("predicted"))
    second = grades.select(*subject, F.col("rater").alias("rater_b"), F.col("verdict").alias("actual"))
    pair = ["task", "rater_a", "rater_b"]
    cells = (first.join(second, subject).where("rater_a < rater_b").groupBy(*pair, "predicted", "actual")
             .agg(F.count("*").alias("n")))
    return E.overall_metrics(cells, pair).select(*pair, "n", F.col("accuracy").alias("agreement"), "kappa")
