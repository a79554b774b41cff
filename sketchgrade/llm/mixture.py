"""Mix sources to target weights along a time-varying curriculum.

A source's weight gives its share of all words, up to ``max_repeats`` times
its own size; what it cannot take goes to the others.  Over the training time
its rate runs linearly from ``1 - ramp`` to ``1 + ramp`` times the mean, so
the words due by time t are ``target * (t + ramp * (t * t - t))``.  A
source's documents, in a fixed random order and repeated as often as the
target asks, get the times at which their first words are due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
#: Slices of each source's random order, so that no running sum needs a whole source in one task.
SLICES = 4096


def cycled_weights(documents: DataFrame) -> DataFrame:
    """``source, weight, ramp``: weights 1, 2, 3, repeating in the order of source names, null last.

    Heavier sources come later in training.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = (F.row_number().over(order) - 1) % 3 + 1
    return (documents.select("source").distinct().withColumn("weight", weight.cast("double"))
            .withColumn("ramp", (F.col("weight") - 2) / 2))


def source_targets(sizes: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    With sources in the order in which they reach their limits, the words
    left over for each one and those behind it show whether it reaches its own.
    """
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    limited = (sizes.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
               .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
               .withColumn("share", F.col("left") / (F.sum("weight").over(everything)
                                                     - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
               .withColumn("level", F.when(F.col("share") * F.col("weight") < F.col("limit"), F.col("share"))))
    level = F.max("level").over(everything)
    return limited.withColumn("target", F.when(F.col("level").isNull(), F.col("limit"))
                              .otherwise(level * F.col("weight"))).drop("limit", "left", "share", "level")


def due_time(words: Column, target: Column, ramp: Column) -> Column:
    """Training time, 0 to 1, at which a source has to deliver its ``words``-th word."""
    share = words / target
    root = (1 - ramp) + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * share)
    return F.when(root > 0, 2 * share / root).otherwise(0.0)


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3) -> DataFrame:
    """How much of every document a mix takes, and when.

    ``weights`` has ``source, weight, ramp`` (ramp from -1 to 1) for every
    source; by default :func:`cycled_weights`.  Returns, per input row,
    ``doc_id``, ``source``, ``size`` (words; null text: 0), ``source_size``,
    ``target`` (words due from its source), ``taken`` (words taken, repeats
    counted) and ``times`` (training time of each repeat), sorted by first
    time; rows that are not taken come last.  A source's last document may be
    cut to meet the target.  The result depends on the rows alone.
    """
    weights = cycled_weights(documents) if weights is None else weights
    draw = F.xxhash64(F.lit("mix"), "doc_id", "text")
    sized = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0))
                             .cast("bigint").alias("size"), draw.alias("draw"), F.pmod(draw, F.lit(SLICES)).alias("slice"))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    weights = weights.withColumnRenamed("source", "name")
    targets = source_targets(sizes.join(weights, F.col("source").eqNullSafe(F.col("name"))).drop("name"), max_repeats)
    by_slice = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("start", F.coalesce(F.sum("slice_size").over(by_slice), F.lit(0)))
    starts = (starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
              .select(F.col("s.source").alias("name"), F.col("slice").alias("part"), "start", "source_size", "target", "ramp"))
    inside = Window.partitionBy("source", "slice").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("part")))
              .withColumn("at", F.col("start") + F.col("inside")))
    due, whole = F.floor("target"), F.floor(F.floor("target") / F.greatest("source_size", F.lit(1)))
    rest = F.greatest(F.lit(0), F.least("size", due - whole * F.col("source_size") - F.col("at")))
    repeats = F.when(F.col("size") == 0, 0).otherwise(whole + F.when(rest > 0, 1).otherwise(0))
    times = F.transform(F.sequence(F.lit(0), F.col("repeats") - 1), lambda i: due_time(
        i * F.col("source_size") + F.col("at"), F.col("target"), F.col("ramp")))
    return (placed.withColumn("taken", whole * F.col("size") + rest).withColumn("repeats", repeats.cast("int"))
            .withColumn("times", F.when(F.col("repeats") > 0, times).otherwise(F.array().cast("array<double>")))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "times")
            .orderBy(F.try_element_at("times", F.lit(1)).asc_nulls_last()))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per repeat of a mixed document, sorted by training time.

    Returns ``doc_id``, ``source``, ``position`` (time, 0 to 1), ``repeat``
    and ``words``, how many words of the document this repeat takes.
    """
    left = F.col("taken") - F.col("repeat") * F.col("size")
    return (mixed.select("doc_id", "source", "size", "taken", F.posexplode("times").alias("repeat", "position"))
            .select("doc_id", "source", "position", "repeat", F.least("size", left).alias("words")).orderBy("position"))
