"""Agreement between a scorer and the human graders.

Every function here works on counts: :func:`confusion_counts` reduces the
scored rows to one small table of cells per comparison (a single
aggregation that combines map-side), and the metrics are arithmetic over
those cells.  Undefined ratios are null (``try_divide``), never errors.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as Ty
from pyspark.sql.window import Window

from ..functions import stats

# The tail-probability UDFs run Python on the executors.  Ship this module
# and the stats helpers by value with each UDF, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(stats)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unpivot_items(df: DataFrame, items: dict[str, tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Long (item, predicted, actual) rows from wide verdict columns.

    ``items`` maps an item name to its (predicted column, actual column).
    """
    structs = [F.struct(F.lit(item).alias("item"), F.col(p).alias("predicted"), F.col(a).alias("actual"))
               for item, (p, a) in items.items()]
    return df.select(*keep, F.inline(F.array(*structs)))


def confusion_counts(df: DataFrame, classes: Sequence[str], by: Sequence[str] = (),
                     pred: str = "predicted", truth: str = "actual") -> DataFrame:
    """(by..., predicted, actual, n) for every class pair, zero cells included.

    Rows with a null on either side, or a value outside ``classes``, count
    in no cell.  A by-group appears if it has any row, so an item without a
    usable pair has zero cells.
    """
    p, t = F.col(pred), F.col(truth)
    cells = [(cp, ca) for cp in classes for ca in classes]
    aggs = [F.count_if((p == cp) & (t == ca)).alias(f"c{i}") for i, (cp, ca) in enumerate(cells)]
    wide = df.groupBy(*by).agg(*aggs)
    long = [F.struct(F.lit(cp).alias("predicted"), F.lit(ca).alias("actual"),
                     F.col(f"c{i}").cast("long").alias("n")) for i, (cp, ca) in enumerate(cells)]
    return wide.select(*by, F.inline(F.array(*long)))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def binary_cells(cm: DataFrame, by: Sequence[str] = (), positive: str = "accept",
                 negative: str = "reject") -> DataFrame:
    """tp, fp, fn, tn per group from long confusion counts."""
    P, A, n = F.col("predicted"), F.col("actual"), F.col("n")

    def cell(pv, av):
        return F.sum(F.when((P == pv) & (A == av), n).otherwise(0)).cast("long")

    return cm.groupBy(*by).agg(
        cell(positive, positive).alias("tp"), cell(positive, negative).alias("fp"),
        cell(negative, positive).alias("fn"), cell(negative, negative).alias("tn"))


def binary_metrics(cells: DataFrame) -> DataFrame:
    """Accuracy, no-information rate, kappa and positive-class metrics."""
    # products of counts exceed a bigint, so they are doubles from here on
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    po = _ratio(tp + tn, n)
    pe = _ratio((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    sens = _ratio(tp, tp + fn)
    spec = _ratio(tn, tn + fp)
    return cells.withColumns({
        "n": n.cast("long"),
        "accuracy": po,
        "no_information_rate": _ratio(F.greatest(tp + fn, fp + tn), n),
        "kappa": F.try_divide(po - pe, F.lit(1.0) - pe),
        "sensitivity": sens,
        "specificity": spec,
        "ppv": _ratio(tp, tp + fp),
        "npv": _ratio(tn, tn + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        "balanced_accuracy": (sens + spec) / 2.0,
    })


def overall_metrics(cm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, accuracy, no-information rate and Cohen's kappa for any class count."""
    P, A, n = F.col("predicted"), F.col("actual"), F.col("n")
    pred_m = cm.groupBy(*by, P.alias("cls")).agg(F.sum(n).alias("pm"))
    act_m = cm.groupBy(*by, A.alias("cls")).agg(F.sum(n).alias("am"),
                                                F.sum(F.when(P == A, n).otherwise(0)).alias("agree"))
    marg = pred_m.join(act_m, [*by, "cls"], "full")
    tot = marg.groupBy(*by).agg(
        F.sum(F.coalesce("am", F.lit(0))).alias("n"),
        F.sum(F.coalesce("agree", F.lit(0))).alias("agree"),
        F.max(F.coalesce("am", F.lit(0))).alias("largest"),
        F.sum(F.coalesce("pm", F.lit(0)).cast("double") * F.coalesce("am", F.lit(0))).alias("pe_num"))
    po = _ratio(F.col("agree"), F.col("n"))
    pe = _ratio(F.col("pe_num"), F.col("n").cast("double") * F.col("n"))
    return tot.select(
        *by, F.col("n").cast("long").alias("n"),
        po.alias("accuracy"),
        _ratio(F.col("largest"), F.col("n")).alias("no_information_rate"),
        F.try_divide(po - pe, F.lit(1.0) - pe).alias("kappa"))


_TESTS_SCHEMA = Ty.StructType([
    Ty.StructField("acc_lower", Ty.DoubleType()),
    Ty.StructField("acc_upper", Ty.DoubleType()),
    Ty.StructField("p_vs_nir", Ty.DoubleType()),
    Ty.StructField("mcnemar_stat", Ty.DoubleType()),
    Ty.StructField("mcnemar_p", Ty.DoubleType()),
])


@F.pandas_udf(_TESTS_SCHEMA)
def _binary_tests(tp: pd.Series, fp: pd.Series, fn: pd.Series, tn: pd.Series) -> pd.DataFrame:
    rows = []
    for a, b, c, d in zip(tp, fp, fn, tn):
        a, b, c, d = int(a), int(b), int(c), int(d)
        n, k = a + b + c + d, a + d
        lower, upper = stats.clopper_pearson(k, n)
        nir = max(a + c, b + d) / n if n else None
        p_nir = stats.binom_upper_tail(k, n, nir) if n else None
        stat, p = stats.mcnemar(b, c)
        rows.append((lower, upper, p_nir, stat, p))
    return pd.DataFrame(rows, columns=[f.name for f in _TESTS_SCHEMA.fields])


def binary_tests(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact accuracy interval, test against the no-information rate, McNemar.

    The Python function sees one row per comparison (four counts), after
    Spark has aggregated all scored rows.
    """
    out = cells.select(*by, _binary_tests("tp", "fp", "fn", "tn").alias("t"))
    return out.select(*by, "t.*")


def class_metrics(cm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each class against the rest: sensitivity, specificity, PPV, NPV, F1,
    prevalence, detection rate, detection prevalence, balanced accuracy."""
    P, A, n = F.col("predicted"), F.col("actual"), F.col("n")
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    per = cm.groupBy(*by, A.alias("cls")).agg(F.sum(F.when(P == A, n).otherwise(0)).alias("tp"),
                                              F.sum(n).alias("actual_n"))
    pred = cm.groupBy(*by, P.alias("cls")).agg(F.sum(n).alias("pred_n"))
    m = per.join(pred, [*by, "cls"], "full").fillna(0, ["tp", "actual_n", "pred_n"])
    total = F.sum("actual_n").over(w)
    tp, pos, called = F.col("tp"), F.col("actual_n"), F.col("pred_n")
    fn, fp = pos - tp, called - tp
    tn = total - tp - fn - fp
    sens, spec = _ratio(tp, pos), _ratio(tn, tn + fp)
    return m.select(
        *by, F.col("cls").alias("class"),
        sens.alias("sensitivity"), spec.alias("specificity"),
        _ratio(tp, called).alias("ppv"), _ratio(tn, tn + fn).alias("npv"),
        _ratio(2 * tp, pos + called).alias("f1"),
        _ratio(pos, total).alias("prevalence"), _ratio(tp, total).alias("detection_rate"),
        _ratio(called, total).alias("detection_prevalence"),
        ((sens + spec) / 2.0).alias("balanced_accuracy"))


_SYMMETRY_SCHEMA = Ty.StructType([
    Ty.StructField("symmetry_stat", Ty.DoubleType()),
    Ty.StructField("symmetry_df", Ty.IntegerType()),
    Ty.StructField("symmetry_p", Ty.DoubleType()),
])


@F.pandas_udf(_SYMMETRY_SCHEMA)
def _symmetry(cells: pd.Series) -> pd.DataFrame:
    rows = []
    for group in cells:
        counts = {(c["predicted"], c["actual"]): int(c["n"]) for c in group}
        classes = sorted({k for pair in counts for k in pair})
        pairs = [(counts.get((a, b), 0), counts.get((b, a), 0))
                 for i, a in enumerate(classes) for b in classes[i + 1:]]
        rows.append(stats.bowker(pairs))
    return pd.DataFrame(rows, columns=[f.name for f in _SYMMETRY_SCHEMA.fields])


def symmetry_test(cm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bowker's test that the confusion table is symmetric, per group.

    Each group's K x K cells (K is the small class count) are gathered into
    one array and the statistic is evaluated on it.
    """
    cells = cm.groupBy(*by).agg(F.collect_list(F.struct("predicted", "actual", "n")).alias("cells"))
    out = cells.select(*by, _symmetry("cells").alias("t"))
    return out.select(*by, "t.*")


def accuracy_by(df: DataFrame, by: Sequence[str], pred: str = "predicted", truth: str = "actual") -> DataFrame:
    """n, accuracy and no-information rate over rows with a non-null truth.

    A null prediction counts as wrong.  The no-information rate is the
    largest share of one truth value.
    """
    rows = df.where(F.col(truth).isNotNull())
    per_class = rows.groupBy(*by, F.col(truth).alias("__cls")).agg(
        F.count("*").alias("__n"),
        F.count_if(F.coalesce(F.col(pred) == F.col(truth), F.lit(False))).alias("__hit"))
    return per_class.groupBy(*by).agg(
        F.sum("__n").cast("long").alias("n_test"),
        _ratio(F.sum("__hit"), F.sum("__n")).alias("accuracy"),
        _ratio(F.max("__n"), F.sum("__n")).alias("no_information_rate"))


_REPORT_SCHEMA = Ty.StructType([
    Ty.StructField("acc_lower", Ty.DoubleType()),
    Ty.StructField("acc_upper", Ty.DoubleType()),
    Ty.StructField("p_vs_nir", Ty.DoubleType()),
    Ty.StructField("symmetry_p", Ty.DoubleType()),
])


@F.pandas_udf(_REPORT_SCHEMA)
def _report_tests(confusion: pd.Series) -> pd.DataFrame:
    rows = []
    for group in confusion:
        counts = {(c["predicted"], c["actual"]): int(c["n"]) for c in group}
        classes = sorted({actual for _, actual in counts})
        n, right = sum(counts.values()), sum(counts[c, c] for c in classes)
        lower, upper = stats.clopper_pearson(right, n)
        largest = max(sum(counts[p, a] for p in classes) for a in classes)
        p_nir = stats.binom_upper_tail(right, n, largest / n) if n else None
        pairs = [(counts[a, b], counts[b, a]) for i, a in enumerate(classes) for b in classes[i + 1:]]
        if len(pairs) == 1:
            symmetry = stats.mcnemar(*pairs[0])[1]
        else:
            symmetry = stats.bowker(pairs)[2] if all(a + b for a, b in pairs) else None
        rows.append((lower, upper, p_nir, symmetry))
    return pd.DataFrame(rows, columns=[f.name for f in _REPORT_SCHEMA.fields], dtype="float64")


def agreement_report(cm: DataFrame, by: Sequence[str], positive: str = "accept") -> DataFrame:
    """The full report of each comparison in long confusion counts.

    Accuracy with its exact interval and test against the no-information
    rate, kappa, a symmetry test (McNemar's for two classes, Bowker's for
    more, null if a pair of opposite cells is empty) and the metrics of the
    ``positive`` class.
    """
    cells = cm.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("predicted", "actual", "n"))).alias("confusion"))
    tests = cells.withColumn("t", _report_tests("confusion"))
    classes = class_metrics(cm, by).where(F.col("class") == positive)
    return (tests.join(overall_metrics(cm, by), list(by)).join(classes, list(by)).select(
        *by, "confusion", F.col("n").alias("n_test"), "accuracy", "t.acc_lower", "t.acc_upper", "no_information_rate",
        "t.p_vs_nir", "kappa", "t.symmetry_p", "sensitivity", "specificity", "ppv"))
