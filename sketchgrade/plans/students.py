"""Agreement with human graders, judged by student rather than by row.

One student's saves are alike, so rows are not independent: a model tested on
rows of students it has learned from looks better than it is, and an interval
over rows is too narrow.  These jobs keep each account's rows together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import boosting as B
from ..operators import evaluation as E
from ..session import checkpoint_root
from .study import SEED, TASKS, Task, _each_task

ACCOUNT = "user_business_key"
FOLDS = 5
#: Accounts are dealt to folds by so many hash ranges.
RANGES = 4096
#: Times that accounts are drawn again to see how figures vary.
DRAWS = 400
#: Chances that an account is drawn at most 0, 1, 2, ... times (Poisson with mean 1).
DRAWN_AT_MOST = [0.36787944, 0.73575888, 0.91969860, 0.98101184, 0.99634015, 0.99940582, 0.99991676, 0.99998975]


def with_account_folds(rows: DataFrame, account: str = ACCOUNT, folds: int = FOLDS) -> DataFrame:
    """Add ``fold``: all rows of an account in one, and nearly as many accounts in each.

    Accounts lie in hash ranges; folds are runs of neighbouring ranges, cut
    where the running number of accounts passes each fold's share.
    """
    place = F.pmod(F.xxhash64(F.lit(SEED), F.col(account)), F.lit(RANGES))
    counts = rows.select(account).distinct().groupBy(place.alias("place")).count().orderBy("place").collect()
    total, seen, first = sum(r["count"] for r in counts), 0, [0]
    for r in counts:
        if len(first) < folds and seen >= total * len(first) / folds:
            first.append(r.place)
        seen += r["count"]
    return rows.withColumn("fold", F.size(F.filter(F.array(*map(F.lit, first)), lambda f: f <= place)) - 1)


def graded_work(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    """The labelled rows of a task with account, features, rule verdicts and labels."""
    columns = dict.fromkeys([ACCOUNT, *task.features, *(c for pair in task.items.values() for c in pair)])
    return task.labelled(spark, data_dir).select(*columns)


def judge_unseen(work: DataFrame, task: Task) -> DataFrame:
    """(account, item, scorer, predicted, actual) of every row, by a model fitted without the row's account.

    The models of all folds grow side by side; each sees only labels of the
    other folds, also when its tree depth is chosen.
    """
    work = with_account_folds(work).checkpoint()
    names = {(fold, item): f"{item}@{fold}" for fold in range(FOLDS) for item in task.items}
    hidden = {f"__label_{name}": F.when(F.col("fold") != fold, F.col(task.items[item][1])) for (fold, item), name in names.items()}
    models = B.fit_items(work.withColumns(hidden).drop("fold"), {name: f"__label_{name}" for name in names.values()}, task.features,
                         task.classes, task.trials, task.levels, {name: fold for (fold, _), name in names.items()})
    judged = B.predict_items(work, models)
    verdict = {item: F.coalesce(*[F.when(F.col("fold") == fold, F.col(f"`model_{names[fold, item]}`")) for fold in range(FOLDS)])
               for item in task.items}
    return judged.select(ACCOUNT, F.inline(F.array(*[
        F.struct(F.lit(item).alias("item"), F.lit(scorer).alias("scorer"), said.alias("predicted"), F.col(label).alias("actual"))
        for item, (rule, label) in task.items.items() for scorer, said in (("model", verdict[item]), ("rule", F.col(rule)))])))


def unseen_student_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of models and rules on the work of students no model has learned from."""
    checkpoint_root(spark)

    def run(task: Task) -> DataFrame:
        pairs = judge_unseen(graded_work(spark, data_dir, task), task).where(F.col("actual").isin(task.classes))
        most = F.greatest(*[F.count_if(F.col("actual") == c) for c in task.classes])
        right = F.count_if(F.coalesce(F.col("predicted") == F.col("actual"), F.lit(False)))
        return pairs.groupBy("item", "scorer").agg(
            F.count("*").alias("n_test"), F.count_distinct(ACCOUNT).alias("n_students"),
            (right / F.count("*")).alias("accuracy"), (most / F.count("*")).alias("no_information_rate")).select(F.lit(task.name).alias("task"), "*")

    return reduce(DataFrame.union, _each_task(run))


def drawn_again(cells: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Accuracy and kappa per ``task, item`` with their standard errors over accounts.

    ``cells`` has ``task, item``, the account, ``predicted, actual`` and
    their number ``n``.  Each draw takes every account a random number of
    times, one on average, with all its pairs; the number follows from a hash
    of account and draw, so draws are sums over cells in one aggregation.
    Draw 0 takes every account once.  Every cell meets every draw, so those
    rows carry numbers only: the kind of pair goes by its hash.
    """
    kind = ["task", "item", "predicted", "actual"]
    kinds = cells.select(F.xxhash64(*kind).alias("kind"), *kind).distinct()
    chance = F.pmod(F.xxhash64(F.col(ACCOUNT), F.col("draw"), F.lit(SEED)), F.lit(1 << 53)) / (1 << 53)
    times = F.when(F.col("draw") == 0, 1).otherwise(sum((F.col("chance") > p).cast("int") for p in DRAWN_AT_MOST))
    weighed = (cells.select(F.xxhash64(*kind).alias("kind"), ACCOUNT, "n", F.explode(F.sequence(F.lit(0), F.lit(draws))).alias("draw"))
               .select("kind", "draw", "n", chance.alias("chance")).groupBy("kind", "draw").agg(F.sum(times * F.col("n")).alias("w"))
               .where("w > 0").join(F.broadcast(kinds), "kind").drop("kind"))
    keys = ["task", "item", "draw"]
    said = weighed.groupBy(*keys, F.col("predicted").alias("class")).agg(F.sum("w").alias("said"), F.lit(0).alias("was"))
    was = weighed.groupBy(*keys, F.col("actual").alias("class")).agg(F.lit(0).alias("said"), F.sum("w").alias("was"))
    chance_of_same = (said.union(was).groupBy(*keys, "class").agg(F.sum("said").alias("said"), F.sum("was").alias("was"))
                      .groupBy(*keys).agg(F.sum(F.col("said").cast("double") * F.col("was")).alias("products")))
    figures = (weighed.groupBy(*keys).agg(F.sum("w").alias("n"), F.sum(F.when(F.col("predicted") == F.col("actual"), F.col("w")).otherwise(0)).alias("same"))
               .join(chance_of_same, keys).withColumn("accuracy", F.col("same") / F.col("n"))
               .withColumn("expected", F.col("products") / F.col("n") / F.col("n"))
               .withColumn("kappa", F.when(F.col("expected") < 1, F.try_divide(F.col("accuracy") - F.col("expected"), 1 - F.col("expected")))))
    first, again = F.col("draw") == 0, F.col("draw") > 0
    return figures.groupBy("task", "item").agg(
        F.max(F.when(first, F.col("n"))).alias("n"), F.max(F.when(first, F.col("accuracy"))).alias("accuracy"),
        F.max(F.when(first, F.col("kappa"))).alias("kappa"), F.stddev_pop(F.when(again, F.col("accuracy"))).alias("accuracy_se"),
        F.stddev_pop(F.when(again, F.col("kappa"))).alias("kappa_se"))


def rule_agreement_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each rule's agreement with graders could be chance, as students and not saves are drawn."""
    checkpoint_root(spark)

    def cells(task: Task) -> DataFrame:
        pairs = E.unpivot_items(task.labelled(spark, data_dir), task.items, keep=[ACCOUNT])
        return (pairs.where(F.col("predicted").isin(task.classes) & F.col("actual").isin(task.classes))
                .groupBy(F.lit(task.name).alias("task"), "item", ACCOUNT, "predicted", "actual").agg(F.count("*").alias("n")))

    every = reduce(DataFrame.union, [cells(task) for task in TASKS]).checkpoint()
    students = every.groupBy("task", "item").agg(F.count_distinct(ACCOUNT).alias("n_students"))
    return drawn_again(every).join(students, ["task", "item"]).select(
        "task", "item", "n", "n_students", "accuracy", "kappa", "accuracy_se", "kappa_se")
