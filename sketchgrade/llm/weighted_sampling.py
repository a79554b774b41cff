"""Document fingerprints by consistent weighted sampling.

Every sample picks one word of a text, weighted by its number of
occurrences, so that two texts pick the same word at the same level with a
probability equal to their generalised Jaccard similarity: the sum of the
lesser counts over the sum of the greater.  A word's hash gives, per sample,
r and c from Gamma(2, 1) and b from the unit interval; its weight w is
rounded down to a level t = floor(ln w / r + b), and the word with the least
ln c - r * (t - b + 1) is picked.  The gamma variates come from quantile
tables, which costs far less than their logarithms.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a sample that name the word and level picked; the bits above hold the order.
NAME_BITS = 24
#: Binary logarithm of a quantile table's size.
CELLS = 7


def _gamma(p: float) -> float:
    """Quantile of the Gamma(2, 1) distribution."""
    low, high = 0.0, 60.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - math.exp(-middle) * (1 + middle) < p else (low, middle)
    return high


def _table(step: float, log: bool = False) -> Column:
    """Quantiles at the middle of each cell of width ``step``, as a constant array."""
    values = [_gamma((i + 0.5) * step) for i in range(1 << CELLS)]
    return F.from_json(F.lit(json.dumps([math.log(v) if log else v for v in values])), "array<double>")


def _samples(count: int) -> list[Column]:
    """Sample values of a word (columns ``word``, a hash, and ``log_count``): the smallest is picked."""
    r_table = _table(2.0 ** -CELLS)
    # five tables, each 16 times finer than the last, so small variates stay distinct
    c_tables = [_table(2.0 ** -(CELLS + 4 * i), log=True) for i in range(5)]

    def bits(value: Column, shift: int, width: int) -> Column:
        return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1)).cast("int")

    def sample(index: int) -> Column:
        value = F.xxhash64("word", F.lit(index))
        r = F.get(r_table, bits(value, 0, CELLS))
        top = CELLS + 16
        log_c = F.get(c_tables[4], bits(value, CELLS, CELLS))
        for i in (3, 2, 1, 0):
            cell = bits(value, CELLS + 16 - 4 * i, CELLS)
            log_c = F.when(cell >= 1 << (CELLS - 4), F.get(c_tables[i], cell)).otherwise(log_c)
        b = bits(value, CELLS + top, 20) / float(1 << 20)
        level = F.floor(F.col("log_count") / r + b)
        order = log_c - r * (level - b + 1)
        name = F.shiftrightunsigned(value, 64 - NAME_BITS).bitwiseXOR(level.bitwiseAND(F.lit(0xFFFF)))
        return F.shiftleft(((order + 256) * float(1 << 30)).cast("bigint"), NAME_BITS).bitwiseOR(name)

    return [sample(i) for i in range(count)]


def fingerprints(documents: DataFrame, samples: int = 16) -> DataFrame:
    """Fingerprint the ``text`` of every row; the other columns stay.

    A fingerprint is ``samples`` groups of six hex digits; :func:`likeness`
    compares two.  Words are separated by ASCII whitespace.  Null, empty and
    blank texts share one fingerprint.  Repeated rows stay repeated.
    """
    kept = [c for c in documents.columns if c != "text"]
    plain = F.translate(F.coalesce("text", F.lit("")), "\t\n\v\f\r", "     ")
    hashed = documents.select(*kept, F.sort_array(F.transform(
        F.filter(F.split(plain, " "), lambda w: w != ""), lambda w: F.xxhash64(w))).alias("_words"))
    # the last place of every run of equal words; distances between them are the counts
    last = F.filter(F.sequence(F.lit(0), F.size("_words")), lambda i: (i == 0) | ~F.get("_words", i - 1).eqNullSafe(
        F.get("_words", i)))
    runs = hashed.withColumn("_ends", last)
    words = F.transform(F.slice("_ends", 2, F.greatest(F.size("_ends") - 1, F.lit(0))), lambda end, i: F.struct(
        F.get("_words", end - 1).alias("word"), (end - F.get("_ends", i)).alias("count")))
    marked = F.concat(F.array(F.struct(F.lit(None).cast("bigint").alias("word"), F.lit(0).alias("count"))), words)
    terms = (runs.select(*kept, F.explode(marked).alias("_term"))
             .select(*kept, F.col("_term.word").alias("word"), F.ln("_term.count").alias("log_count")))
    picked = terms.groupBy(*kept).agg(
        F.count(F.when(F.col("word").isNull(), 1)).alias("_copies"),
        *[F.min(F.when(F.col("word").isNotNull(), s)).alias(f"_s{i}") for i, s in enumerate(_samples(samples))])
    name = [F.lpad(F.lower(F.hex(F.coalesce(F.col(f"_s{i}").bitwiseAND(F.lit((1 << NAME_BITS) - 1)), F.lit(0)))), 6, "0")
            for i in range(samples)]
    return (picked.select(*kept, F.concat(*name).alias("fingerprint"), F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
            .drop("_copy"))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Share of equal samples of two fingerprints, 0 to 1: estimates generalised Jaccard similarity."""
    digits = NAME_BITS // 4

    def parts(fingerprint: Column | str) -> Column:
        return F.split(F.regexp_replace(fingerprint, f"(.{{{digits}}})(?=.)", "$1 "), " ")

    equal = F.zip_with(parts(left), parts(right), lambda a, b: F.when(a == b, 1.0).otherwise(0.0))
    return F.aggregate(equal, F.lit(0.0), lambda total, x: total + x) / F.size(equal)
