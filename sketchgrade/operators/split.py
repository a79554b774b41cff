"""Exact, seeded train/test split.

Exactly ``round_half_even(ratio * n)`` rows become ``train``.  Each row gets
a 60-bit hash of the seed and its key (``md5``), and the train rows are the
ones with the smallest (hash, key).  The result does not depend on row
order or partitioning, and re-running gives the same sets.

The cut-off is found without sorting or collecting the table: a histogram
of the top 16 hash bits locates the bucket holding the k-th row, a second one
narrows it by 16 more, and the rows of that bucket, one in four billion, are
ordered to pick the exact boundary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 60
STEP_BITS = 16


def row_key(cols: Sequence[str]) -> Column:
    """A text key from several columns, with nulls spelled distinctly."""
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])


def seeded_hash(key: Column, seed: int) -> Column:
    """60-bit non-negative hash of ``seed|key`` from the md5 digest."""
    digest = F.md5(F.concat(F.lit(f"{seed}|"), key))
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("long")


def train_size(n: int, ratio: float) -> int:
    """Half-to-even rounding of the double product ``n * ratio``."""
    return int(round(n * ratio))


def kth_smallest(df: DataFrame, h: str, tie: str, k: int) -> tuple[int, str] | None:
    """(hash, key) of the k-th smallest row by (hash, key), k from 1."""
    if k <= 0:
        return None
    lo, width, remaining = 0, HASH_BITS, k
    col_h = F.col(h)
    for _ in range(2):
        shift = width - STEP_BITS
        in_range = df.where((col_h >= F.lit(lo)) & (col_h < F.lit(lo + (1 << width))))
        hist = (in_range.groupBy(F.shiftright(col_h - F.lit(lo), shift).alias("b"))
                .agg(F.count("*").alias("c")).collect())
        cum = 0
        for row in sorted(hist, key=lambda r: r["b"]):
            if cum + row["c"] >= remaining:
                remaining -= cum
                lo += int(row["b"]) << shift
                break
            cum += row["c"]
        width = shift
    final = df.where((col_h >= F.lit(lo)) & (col_h < F.lit(lo + (1 << width))))
    row = final.select(h, tie).orderBy(h, tie).offset(remaining - 1).limit(1).collect()
    return int(row[0][0]), row[0][1]


def assign_split(df: DataFrame, key_cols: Sequence[str], ratio: float = 0.7, seed: int = 123,
                 set_col: str = "set") -> DataFrame:
    """Add ``set`` ('train' or 'test') with an exact train share.

    ``key_cols`` must identify rows uniquely.  Persist or checkpoint ``df``
    first if it is expensive: it is scanned five times (a count, two
    histograms, the boundary bucket and the assignment).
    """
    hashed = df.withColumns({"__key": row_key(key_cols)}).withColumn("__h", seeded_hash(F.col("__key"), seed))
    n = hashed.count()
    k = train_size(n, ratio)
    cut = kth_smallest(hashed.select("__h", "__key"), "__h", "__key", k)
    if cut is None:
        flag = F.lit(False)
    else:
        flag = F.struct(F.col("__h"), F.col("__key")) <= F.struct(F.lit(cut[0]), F.lit(cut[1]))
    out = hashed.withColumn(set_col, F.when(flag, F.lit("train")).otherwise(F.lit("test")))
    return out.drop("__key", "__h")
