"""Distribution profiles of the system-task features."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geometry as G
from ..session import checkpoint_root
from . import system

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
EXTENT_FEATURES = ["n", "x_range", "y_range", "c_max", "c_mean"]


def feature_pair_profile(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Binned joint counts of feature pairs by human deflection class.

    A table that replaces pairwise scatter plots: every pair among the 20
    summary features, and every pair among the 8 structural features, is
    cut into ``bins`` equal-width bins between each feature's minimum and
    maximum, and labelled rows are counted per (pair, bin, bin, class).
    Bins are computed once per row; the exploded pair rows only reference
    them and are aggregated map-side, so the shuffle carries at most one
    row per cell and partition.  Bin edges are attached to the small result.
    """
    checkpoint_root(spark)
    rows = (system.labelled_features(spark, data_dir).where(F.col("deflection").isNotNull())
            .checkpoint(eager=True))
    feats = G.SUMMARY_FEATURES + G.STRUCTURAL_FEATURES
    bounds = rows.agg(*[F.min(F.col(f).cast("double")).alias(f"lo_{i}") for i, f in enumerate(feats)],
                      *[F.max(F.col(f).cast("double")).alias(f"hi_{i}") for i, f in enumerate(feats)]).first()
    lows, widths = [], []
    for i in range(len(feats)):
        lo, hi = bounds[f"lo_{i}"], bounds[f"hi_{i}"]
        lows.append(lo if lo is not None else 0.0)
        widths.append((hi - lo) / bins if lo is not None and hi > lo else 1.0)
    binned = rows.select("deflection", *[
        F.least(F.floor((F.col(f).cast("double") - F.lit(lows[i])) / F.lit(widths[i])),
                F.lit(bins - 1)).cast("int").alias(f"b{i}") for i, f in enumerate(feats)])
    index = {f: i for i, f in enumerate(feats)}
    pairs = list(combinations(G.SUMMARY_FEATURES, 2)) + list(combinations(G.STRUCTURAL_FEATURES, 2))
    structs = [F.struct(F.lit(index[a]).alias("fx"), F.col(f"b{index[a]}").alias("bin_x"),
                        F.lit(index[b]).alias("fy"), F.col(f"b{index[b]}").alias("bin_y"))
               for a, b in pairs]
    counts = (binned.select("deflection", F.inline(F.array(*structs)))
              .groupBy("fx", "bin_x", "fy", "bin_y", "deflection").agg(F.count("*").cast("long").alias("n")))
    names = F.array(*[F.lit(f) for f in feats])
    low = F.array(*[F.lit(float(v)) for v in lows])
    width = F.array(*[F.lit(float(v)) for v in widths])

    def edge(ix, b, plus):
        return F.element_at(low, ix + 1) + (F.col(b) + plus) * F.element_at(width, ix + 1)

    fx, fy = F.col("fx"), F.col("fy")
    return counts.select(
        F.element_at(names, fx + 1).alias("feature_x"), "bin_x",
        edge(fx, "bin_x", 0).alias("x_low"), edge(fx, "bin_x", 1).alias("x_high"),
        F.element_at(names, fy + 1).alias("feature_y"), "bin_y",
        edge(fy, "bin_y", 0).alias("y_low"), edge(fy, "bin_y", 1).alias("y_high"),
        "deflection", "n")


def approx_extent_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of per-submission extent features.

    ``percentile_approx`` keeps a mergeable sketch per partition; with the
    default accuracy the rank error is at most 1/10,000 of the count.
    """
    stats = G.extent_stats(system.latest_points(spark, data_dir))
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
               for f in EXTENT_FEATURES]
    long = stats.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull())
    q = long.groupBy("feature").agg(
        F.percentile_approx("value", QUANTILES, accuracy).alias("values"))
    return q.select("feature", F.inline(F.arrays_zip(
        F.array(*[F.lit(x) for x in QUANTILES]).alias("q"), F.col("values").alias("value"))))
