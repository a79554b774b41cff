"""Find benchmark texts inside documents by greedy string tiling.

A seed is a run of ``min_words`` words, hashed by a rolling combination of
word hashes.  Documents and benchmark texts join on shared seeds.  Seeds on
one diagonal (equal distance between both positions) merge into maximal
matches, and tiling marks the longest match again and again, each word on
either side once.  The share of a benchmark text's words under tiles is its
coverage, which passages moved about in the document do not lower.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrade.llm.filters import bit_filter, may_contain
from sketchgrade.llm.words import WordHasher, combine, text_blocks


def _seeds(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Text number, word position and hash of every run of ``width`` words."""
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(hashes)) - np.repeat(ends - counts, counts)
    runs = hashes[: max(0, len(hashes) - width + 1)]
    for step in range(1, width):
        runs = combine(runs, hashes[step : len(runs) + step])
    whole = position[: len(runs)] + width <= counts[text[: len(runs)]]
    return text[: len(runs)][whole], position[: len(runs)][whole], runs[whole].view(np.int64)


def seed_table(texts: DataFrame, min_words: int, keep: np.ndarray | None = None) -> DataFrame:
    """``row, position, seed, words`` of texts given as ``row, text``.

    ``keep``: a :func:`bit_filter`; seeds that it rules out are left out.
    """
    spark = texts.sparkSession
    allowed = spark.sparkContext.broadcast(keep) if keep is not None else None

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False)
            for first, block in text_blocks(batch.column(1)):
                hashes, counts = hasher(block)
                text, position, seed = _seeds(hashes, counts, min_words)
                if allowed is not None:
                    hit = may_contain(allowed.value, seed)
                    text, position, seed = text[hit], position[hit], seed[hit]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows[first + text], position, seed, counts[text])],
                    ["row", "position", "seed", "words"])

    return texts.select("row", "text").mapInArrow(seeds, "row bigint, position bigint, seed bigint, words bigint")


def _short_items(texts: DataFrame, items: DataFrame, min_words: int) -> DataFrame:
    """Where documents contain items of fewer than ``min_words`` words, as whole phrases.

    Items of each length have their own seeds, which cover them whole.
    """
    found = []
    for width in range(1, min_words):
        own = seed_table(items, width).where(F.col("words") == width).select(F.col("row").alias("item"), "seed")
        if own.head(1):
            seeds = seed_table(texts, width, bit_filter(own, "seed"))
            found.append(seeds.join(own, "seed").groupBy("row", "item").agg(F.min("position").alias("word"))
                         .withColumn("words", F.lit(width).cast("bigint")))
    rows = reduce(DataFrame.union, found) if found else texts.sparkSession.createDataFrame([], "row bigint, item bigint, word bigint, words bigint")
    return rows.select("row", "item", F.col("words").alias("matched_words"), F.col("words").alias("item_words"), F.lit(1.0).alias("coverage"),
                       F.array(F.struct("word", F.lit(0).cast("bigint").alias("item_word"), "words")).alias("tiles"))


def tile(positions: np.ndarray, others: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (position, other position, words) from the positions of shared seeds.

    The longest match wins, the earliest on a tie; what overlaps it is cut
    and competes again while it still has ``width`` words.
    """
    order = np.lexsort((positions, positions - others))
    a, b = positions[order], others[order]
    breaks = np.flatnonzero((np.diff(a - b) != 0) | (np.diff(a) > 1)) + 1
    heap = [(-(len(run) + width - 1), int(run[0]), int(other[0]))
            for run, other in zip(np.split(a, breaks), np.split(b, breaks)) if len(run)]
    heapq.heapify(heap)
    used_a = np.zeros(int(a.max(initial=0)) + width, bool)
    used_b = np.zeros(int(b.max(initial=0)) + width, bool)
    tiles = []
    while heap:
        size, at, other = heapq.heappop(heap)
        size = -size
        free = np.concatenate([[False], ~(used_a[at : at + size] | used_b[other : other + size]), [False]])
        edges = np.flatnonzero(np.diff(free))
        if free[1:-1].all():
            used_a[at : at + size] = used_b[other : other + size] = True
            tiles.append((at, other, size))
            continue
        for start, end in zip(edges[0::2].tolist(), edges[1::2].tolist()):
            if end - start >= width:
                heapq.heappush(heap, (start - end, at + start, other + start))
    return tiles


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, min_words: int = 5,
                       min_coverage: float = 0.8) -> DataFrame:
    """Benchmark texts that documents cover by ``min_coverage`` or more.

    Returns ``row`` (hash of the document's id and text), ``doc_id``,
    ``item_id``, ``matched_words``, ``item_words``, ``coverage`` and ``tiles``
    (word positions in document and item, and length).  One row per document
    and item, also when either row is repeated.  An item of fewer than
    ``min_words`` words is found where a document has it whole.  Null and
    empty texts share nothing.
    """
    found = F.xxhash64("doc_id", "text")
    items = benchmark.select(F.xxhash64("item_id", "text").alias("row"), "item_id", "text").dropDuplicates(["row"])
    item_seeds = seed_table(items, min_words)
    keep = bit_filter(item_seeds, "seed")
    texts = documents.select(found.alias("row"), "text")
    seeds = seed_table(texts, min_words, keep).select("row", "position", "seed")
    item_side = item_seeds.select(F.col("row").alias("item"), F.col("position").alias("item_position"), "seed",
                                  F.col("words").alias("item_words"))

    def tiled(key: tuple, shared: pd.DataFrame) -> pd.DataFrame:
        shared = shared.drop_duplicates(["position", "item_position"])
        tiles = tile(shared["position"].to_numpy(), shared["item_position"].to_numpy(), min_words)
        words = int(shared["item_words"].iloc[0])
        matched = sum(size for _, _, size in tiles)
        return pd.DataFrame({"row": [key[0]], "item": [key[1]], "matched_words": [matched], "item_words": [words],
                             "coverage": [matched / words],
                             "tiles": [[{"word": a, "item_word": b, "words": n} for a, b, n in sorted(tiles)]]})

    pairs = (seeds.join(item_side, "seed").groupBy("row", "item").applyInPandas(
        tiled, "row bigint, item bigint, matched_words bigint, item_words bigint, coverage double, "
               "tiles array<struct<word bigint, item_word bigint, words bigint>>")
        .where(F.col("coverage") >= min_coverage)).union(_short_items(texts, items, min_words))
    ids = documents.select(found.alias("row"), "doc_id")
    named = pairs.join(items.select(F.col("row").alias("item"), "item_id"), "item")
    return (named.join(ids, "row").dropDuplicates(["row", "item"])
            .select("row", "doc_id", "item_id", "matched_words", "item_words", "coverage", "tiles"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, min_words: int = 5,
                        min_coverage: float = 0.8) -> DataFrame:
    """The documents that cover no benchmark text, with their columns unchanged."""
    hits = benchmark_overlaps(documents, benchmark, min_words, min_coverage).select("row").distinct()
    return (documents.withColumn("_row", F.xxhash64("doc_id", "text"))
            .join(hits.withColumnRenamed("row", "_row"), "_row", "left_anti").drop("_row"))
