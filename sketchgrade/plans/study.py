"""Scoring studies: boosted-tree models and rubrics against human graders.

For each task the labelled table is split once, exactly 70/30 with a fixed
seed, and the split is checkpointed so every model of the task trains and
is evaluated on the same rows.  Each rubric item gets its own model; on the
test rows both the model and the rule are compared with the human label.
Fitted models can be stored and then score any later work.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from ..functions import tokens as T
from ..operators import boosting as B
from ..operators import evaluation as E
from ..operators import geometry as G
from ..operators import rubric as R
from ..operators.split import assign_split
from ..session import checkpoint_root, scratch_path
from ..sources.annotations import distinct_records
from ..sources.tables import annotations as read_annotations
from . import impacts, molecule, system

RATIO, SEED = 0.7, 123
BINARY = ["accept", "reject"]


@dataclass(frozen=True)
class Task:
    """What a task's models learn from and judge.

    ``labelled`` gives the graded work with features, rule verdicts and human
    labels, ``work`` all work with its account, ``work_id`` and features;
    ``items`` maps each rubric item to its rule column and its label column.
    ``levels`` names the categories of the features; without it they are
    numbers.
    """

    name: str
    labelled: Callable[[SparkSession, str], DataFrame]
    key: list[str]
    work: Callable[[SparkSession, str], DataFrame]
    items: dict[str, tuple[str, str]]
    features: list[str]
    classes: list[str]
    trials: int = 3
    levels: dict[str, list[str]] | None = None

    def split(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """The graded rows with ``set`` train or test, checkpointed."""
        columns = dict.fromkeys([*self.key, *self.features, *(c for pair in self.items.values() for c in pair)])
        checkpoint_root(spark)
        rows = self.labelled(spark, data_dir).select(*columns).checkpoint()
        return assign_split(rows, self.key, RATIO, SEED)

    def fit(self, split: DataFrame) -> dict[str, B.BoostedTreesModel]:
        labels = {item: label for item, (_, label) in self.items.items()}
        return B.fit_items(split.where("set = 'train'").drop("set"), labels, self.features, self.classes,
                           self.trials, self.levels)

    def judged(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """(item, scorer, predicted, actual) of the model and the rule for every held-out row."""
        split = self.split(spark, data_dir)
        scored = B.predict_items(split.where("set = 'test'"), self.fit(split))
        return scored.select(F.inline(F.array(*[
            F.struct(F.lit(item).alias("item"), F.lit(scorer).alias("scorer"), F.col(verdict).alias("predicted"),
                     F.col(label).alias("actual"))
            for item, (rule, label) in self.items.items()
            for scorer, verdict in (("model", f"model_{item}"), ("rule", rule))])))


# ---------------------------------------------------------------- tasks

def _molecule_levels() -> dict[str, list[str]]:
    gases, absorbed = T.vocabulary(T.GASES), T.vocabulary(["absorbed_energy"])
    return {"left_gas": ["absent", *gases], "right_gas": ["absent", *gases],
            "left_absorbed_energy": ["absent", *absorbed], "right_absorbed_energy": ["absent", *absorbed],
            "right_transferred_energy": ["absent", *T.TRANSFER_TOKENS]}


def _impact_levels() -> dict[str, list[str]]:
    names = {"transferred_energy": T.TRANSFER_TOKENS, "gas": T.GASES, "human_factor": T.HUMAN_FACTORS}
    return {f: ["0", *names.get(f.split("_", 1)[1], ["1", "2", "3"])] for f in R.IMPACT_FEATURES}


def _molecule_work(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecule.renamed_events(spark, data_dir).withColumn("work_id", F.col("event_id").cast("string"))


def _impact_work(spark: SparkSession, data_dir: str) -> DataFrame:
    return (impacts.latest_saves(spark, data_dir).transform(R.impact_panel_features)
            .withColumnRenamed(impacts.ACCOUNT, "user_business_key").withColumn("work_id", F.col("event_id").cast("string")))


def _system_work(spark: SparkSession, data_dir: str) -> DataFrame:
    return system.feature_rows(spark, data_dir).withColumn("work_id", F.col(G.SUB))


def _graded_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return system.labelled_features(spark, data_dir).where("deflection is not null and deflection != 'ignore'")


MOLECULE = Task("molecule", molecule.labelled_events, ["event_id", "external_id", "agreement", *molecule.ITEMS],
                _molecule_work, {item: (f"{item}_rule", item) for item in molecule.ITEMS},
                molecule.MODEL_FEATURES, molecule.CLASSES, levels=_molecule_levels())
IMPACTS = Task("impacts", impacts.labelled_saves, ["event_id", "agreement", *R.IMPACT_ITEMS], _impact_work,
               {item: (f"{item}_correct", item) for item in R.IMPACT_ITEMS} | {"all_correct": ("all_correct", "human_all_correct")},
               R.IMPACT_FEATURES, BINARY, levels=_impact_levels())
SYSTEM = Task("system", _graded_submissions, [G.USER, G.SUB, "absorption_and_emission", "deflection"], _system_work,
              {"deflection": ("verdict", "deflection")}, G.SUMMARY_FEATURES, BINARY, trials=5)
TASKS = [MOLECULE, IMPACTS, SYSTEM]


def _each_task(run: Callable[[Task], object]) -> list:
    """``run`` for every task, side by side, as each is a sequence of small jobs."""
    with ThreadPoolExecutor(len(TASKS)) as pool:
        return list(pool.map(run, TASKS))


# ---------------------------------------------------------------- studies

def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for every distinct annotation record."""
    ids = distinct_records(read_annotations(spark, data_dir)).select("annotation_id")
    return assign_split(ids, ["annotation_id"], RATIO, SEED).select("annotation_id", "set")


def molecule_scoring_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and rule accuracy per molecule item on the held-out rows."""
    return E.accuracy_by(MOLECULE.judged(spark, data_dir), ["item", "scorer"])


def impact_scoring_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and rule accuracy per impacts item on the held-out rows."""
    return E.accuracy_by(IMPACTS.judged(spark, data_dir), ["item", "scorer"])


def impact_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model prediction against human label per impacts item on the held-out
    rows, zero cells included; the model-side twin of the rule table."""
    return E.confusion_counts(IMPACTS.judged(spark, data_dir), BINARY, by=["item", "scorer"])


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each impacts item predicted by its own model for every held-out latest save."""
    split = IMPACTS.split(spark, data_dir)
    test = split.where("set = 'test'").select("event_id", *IMPACTS.features).distinct()
    return _verdicts(B.predict_items(test, IMPACTS.fit(split)), IMPACTS, ["event_id"], "predicted")


def system_scoring_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflection model and rule on the held-out submissions, accept positive."""
    long = SYSTEM.judged(spark, data_dir)
    p, a = F.col("predicted"), F.col("actual")
    tp, fp, tn = (F.count_if(c) for c in ((p == "accept") & (a == "accept"), (p == "accept") & (a == "reject"),
                                          (p != "accept") & (a == "reject")))
    rates = long.groupBy("scorer").agg(F.try_divide(tn, tn + fp).alias("specificity"), F.try_divide(tp, tp + fp).alias("ppv"))
    return E.accuracy_by(long, ["scorer"]).join(rates, "scorer")


def model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model, and the rule beside it, agrees with the graders of held-out work.

    One row per task, item and scorer, also where no held-out row has a label.
    """
    def cells(task: Task) -> DataFrame:
        every = spark.createDataFrame([(item, scorer, None, None) for item in task.items for scorer in ("model", "rule")],
                                      "item string, scorer string, predicted string, actual string")
        counts = E.confusion_counts(task.judged(spark, data_dir).union(every), task.classes, by=["item", "scorer"])
        return counts.select(F.lit(task.name).alias("task"), "*").checkpoint()

    return E.agreement_report(reduce(DataFrame.union, _each_task(cells)), ["task", "item", "scorer"])


# ---------------------------------------------------------------- stored models

def store_models(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit every task's models on its training rows and store them in the new folder ``path``."""
    _each_task(lambda task: B.save_models(spark, task.fit(task.split(spark, data_dir)), f"{path}/{task.name}"))


def score_with(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """A verdict per item for all work in ``data_dir``, graded or not, from the models stored in ``path``."""
    def verdicts(task: Task) -> DataFrame:
        work = task.work(spark, data_dir).select("user_business_key", "work_id", *task.features)
        scored = B.predict_items(work, B.load_models(spark, f"{path}/{task.name}"))
        return _verdicts(scored, task, [F.lit(task.name).alias("task"), "user_business_key", "work_id"], "verdict")

    return reduce(DataFrame.union, _each_task(verdicts))


def _verdicts(scored: DataFrame, task: Task, keep: list, name: str) -> DataFrame:
    """One row per scored row and item."""
    return scored.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(item).alias("item"), F.col(f"model_{item}").alias(name)) for item in task.items])))


def stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store models fitted on graded work, then let them judge all current work."""
    path = scratch_path(spark, "models")
    store_models(spark, data_dir, path)
    return score_with(spark, data_dir, path)


# ---------------------------------------------------------------- what models have learned

CONDITIONS = "array<struct<feature: string, values: array<string>, above: double, up_to: double, missing: boolean>>"
RULES = f"task string, item string, round int, rule int, conditions {CONDITIONS}, verdict string, vote double, n_train bigint"


def _task_rules(spark: SparkSession, task: Task, split: DataFrame, models: dict[str, B.BoostedTreesModel]) -> DataFrame:
    """The rules of a task's models; values outside all levels are listed where they pass."""
    unknown = {}
    if task.levels:
        unknown = split.agg(*[F.sort_array(F.collect_set(F.when(~F.col(f).isin(task.levels[f]), F.col(f)))).alias(f)
                              for f in task.features]).first().asDict()
    rows = []
    for item, model in models.items():
        for rule in model.rules():
            for condition in rule["conditions"]:
                if condition["missing"] and condition["values"] is not None:
                    condition["values"] += unknown[condition["feature"]]
            rows.append({"task": task.name, "item": item} | rule)
    return spark.createDataFrame(rows, RULES)


def with_rules_met(work: DataFrame, features: list[str], rules: DataFrame) -> DataFrame:
    """Each row of ``work`` once per item of ``rules``, with the rules it meets as ``met``."""
    rule = F.struct("round", "rule", "conditions", "verdict", "vote")
    per_item = rules.groupBy("item").agg(F.sort_array(F.collect_list(rule)).alias("rules"))
    known = [r.asDict(recursive=True) for r in per_item.collect()]
    rows = work.withColumn("__at", B.rules_met(features, [r["rules"] for r in known])).select(*work.columns, F.inline(F.array(*[
        F.struct(F.lit(r["item"]).alias("item"), F.col(f"__at.i{i}").alias("__met")) for i, r in enumerate(known)])))
    return (rows.join(F.broadcast(per_item), "item")
            .withColumn("met", F.expr("transform(__met, i -> rules[i])")).drop("__met", "rules"))


def verdict_by_rules(classes: list[str]) -> Column:
    """The class with most votes among the rules ``met``."""
    votes = [F.expr(f"aggregate(filter(met, r -> r.verdict = '{c}'), 0D, (total, r) -> total + r.vote)") for c in classes]
    return F.element_at(F.array(*map(F.lit, classes)), F.array_position(F.array(*votes), F.greatest(*votes)).cast("int"))


def fitted_model_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every model has learned, as rules with conditions, verdict, vote and the training rows they rest on.

    Fails if the rules do not give the model's own verdict on every held-out
    row; rows with the same features are checked together.
    """
    def run(task: Task) -> DataFrame:
        split = task.split(spark, data_dir)
        models = task.fit(split)
        rules = _task_rules(spark, task, split, models)
        own = B.predict_items(split.where("set = 'test'").select(*task.features).distinct(), models)
        judged = with_rules_met(own, task.features, rules).withColumn(
            "model", F.coalesce(*[F.when(F.col("item") == item, F.col(f"model_{item}")) for item in models]))
        wrong = judged.where(~verdict_by_rules(task.classes).eqNullSafe(F.col("model")) | (
            F.size(F.array_distinct(F.transform("met", lambda r: r["round"]))) != F.size("met"))).count()
        if wrong:
            raise RuntimeError(f"{wrong} verdicts of the {task.name} rules differ from the models'")
        return rules

    return reduce(DataFrame.union, _each_task(run))


def model_feature_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """For how many training rows each feature helps to decide an item's verdict."""
    def run(task: Task) -> DataFrame:
        split = task.split(spark, data_dir)
        rules = _task_rules(spark, task, split, task.fit(split))
        # rows with the same features meet the same rules
        states = split.where("set = 'train'").groupBy(*task.features).agg(*[
            F.count_if(F.col(name).isin(task.classes)).alias(f"n_{item}") for item, (_, name) in task.items.items()])
        graded = F.coalesce(*[F.when(F.col("item") == item, F.col(f"n_{item}")) for item in task.items])
        met = with_rules_met(states, task.features, rules).withColumn("graded", graded).where("graded > 0")
        used = F.expr("array_distinct(flatten(transform(met, r -> transform(r.conditions, c -> c.feature))))")
        return (met.select("item", "graded", F.explode(used).alias("feature")).groupBy("item", "feature").agg(F.sum("graded").alias("n_train"))
                .select(F.lit(task.name).alias("task"), "item", "feature", "n_train"))

    return reduce(DataFrame.union, _each_task(run))


# ---------------------------------------------------------------- all models

_TRAINING_SCHEMA = Ty.StructType([
    Ty.StructField("task", Ty.StringType()), Ty.StructField("item", Ty.StringType()),
    Ty.StructField("n_classes", Ty.IntegerType()), Ty.StructField("tree", Ty.IntegerType()),
    Ty.StructField("alpha", Ty.DoubleType()), Ty.StructField("train_error", Ty.DoubleType()),
    Ty.StructField("depth", Ty.IntegerType()), Ty.StructField("num_nodes", Ty.IntegerType()),
])


def boosted_tree_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one boosted-tree model per rubric item of all three tasks.

    Returns one row per fitted tree: its task, item, class count, vote
    weight and weighted training error, depth and size.
    """
    fitted = _each_task(lambda task: task.fit(task.split(spark, data_dir)))
    rows = [(task.name, item, len(model.classes), s["tree"], float(s["alpha"]), float(s["train_error"]),
             int(s["depth"]), int(s["num_nodes"]))
            for task, models in zip(TASKS, fitted) for item, model in models.items() for s in model.summary()]
    return spark.createDataFrame(rows, _TRAINING_SCHEMA)
