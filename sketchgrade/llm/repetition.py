"""Find stretches of a text that repeat themselves, and collapse them.

A run is a longest possible stretch of words in which words one period apart
are equal.  For periods from ``P`` to ``2 P - 1`` a text is covered with tiles
around every ``P``-th word.  A run of such a period holds the middle of a tile
and the word one period later, and together the matches from there forwards
and backwards (the tile's Z-values at these places) span a period.  Tiles are
solved on their own; what they find of one run meets by document and period,
and overlapping pieces are stitched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sketchgrade.llm.tables import saved
from sketchgrade.llm.words import WordHasher, combine, mix, text_blocks

#: Shorter periods are found by comparing every word with the one a period later.
SHORT = 8
PIECES = "array<struct<start: int, stop: int, period: int>>"


def _prime_factors(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of values with a prime factor, and the factor; each pair once."""
    rest, at = np.unique(values, return_inverse=True)
    factors, found = np.ones((16, len(rest)), np.int64), np.zeros(len(rest), np.int64)

    def note(some: np.ndarray, factor: np.ndarray | int) -> None:
        factors[found[some], some] = factor
        found[some] += 1

    factor = 2
    while len(rest) and factor * factor <= rest.max():
        some = np.flatnonzero(rest % factor == 0)
        note(some, factor)
        while len(some):
            rest[some] //= factor
            some = some[rest[some] % factor == 0]
        factor += 1
    some = np.flatnonzero(rest > 1)
    note(some, rest[some])
    for row in factors[: found.max(initial=0)]:
        places = np.flatnonzero(row[at] > 1)
        yield places, row[at[places]]


class _Tiles:
    """Words of some texts, the longest text first, with hashes of all stretches of 1, 2, 4, 8, ... words."""

    def __init__(self, words: np.ndarray, shortest: int) -> None:
        self.levels, self.shortest = [words], shortest

    def level(self, k: int) -> np.ndarray:
        while len(self.levels) <= k:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(combine(last[:-half], last[half:]) if len(last) > half else last[:0])
        return self.levels[k]

    def equal(self, a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
        """Whether the ``2 ** k`` words from ``a`` equal those from ``b``; False outside the texts."""
        hashes = self.level(k)
        inside = (a >= 0) & (b < len(hashes))
        out = np.zeros(len(a), bool)
        out[inside] = hashes[a[inside]] == hashes[b[inside]]
        return out

    def matches(self, a: np.ndarray, b: np.ndarray, k: int, step: int) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on (``step`` 1) or before them (-1), under ``2 ** (k + 1)``."""
        found = np.zeros(len(a), np.int64)
        for level in range(k, -1, -1):
            shift = found if step == 1 else -found - (1 << level)
            found += self.equal(a + shift, b + shift, level).astype(np.int64) << level
        return found

    def primitive(self, start: np.ndarray, period: np.ndarray) -> np.ndarray:
        """False where the words of one period themselves repeat a shorter one."""
        out = np.ones(len(start), bool)
        for at, prime in _prime_factors(period):
            shorter = period[at] // prime
            length = period[at] - shorter
            levels = np.frexp(length)[1] - 1
            for k in np.unique(levels):
                some = levels == k
                first, step = start[at[some]], shorter[some]
                last = first + length[some] - (1 << k)
                out[at[some]] &= ~(self.equal(first, first + step, k) & self.equal(last, last + step, k))
        return out

    def short_periods(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        words = self.levels[0]
        for period in range(1, SHORT):
            at = np.flatnonzero(words[:-period] == words[period:])
            if len(at):
                first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                start, length = at[first], np.diff(first, append=len(at)) + period
                long = length >= max(self.shortest, 2 * period)
                yield start[long], (start + length)[long], np.full(long.sum(), period)

    def settled(self, k: int, runs: tuple[np.ndarray, ...]) -> np.ndarray:
        """Middles of tiles that lie in a run of a short period: longer periods there only repeat it."""
        tile = 1 << k
        start, stop, period = runs
        first, last = -(-(start + tile // 2) // tile), (stop - 5 * tile // 2) // tile
        some = (last >= first) & (period <= tile // 2)
        change = np.zeros(len(self.levels[0]) // tile + 2, np.int64)
        np.add.at(change, first[some], 1)
        np.add.at(change, last[some] + 1, -1)
        return np.cumsum(change) > 0

    def octave(self, k: int, size: int, settled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of runs with periods from ``2 ** k`` to twice that, in the first ``size`` words."""
        tile = 1 << k
        grams = self.level(k - 1)[:size]
        # a match over half a period starts at the middle of the tile or ends there
        candidates = []
        for shift in (0, tile // 2):
            padding = np.zeros(-(len(grams) + shift) % tile, np.uint64)
            row = np.concatenate([np.arange(shift, dtype=np.uint64), grams, padding]).reshape(-1, tile)
            open_rows = np.flatnonzero(~settled[: len(row) - 1])
            places = np.flatnonzero(row[open_rows + 1] == row[open_rows, :1])
            candidates.append(open_rows[places // tile] * tile + places % tile)
        found = np.unique(np.concatenate(candidates))
        middle, period = found // tile * tile, found % tile + tile
        back = self.matches(middle, middle + period, k, -1)
        ahead = self.matches(middle, middle + period, k, 1)
        start, stop = middle - back, middle + period + ahead
        repeats = (back + ahead >= period) & (stop - start >= self.shortest)
        return start[repeats], stop[repeats], period[repeats]


def _pieces(words: np.ndarray, counts: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """Text, start, stop and period of all pieces of runs, by text."""
    ends = np.cumsum(counts)
    order = np.argsort(-counts, kind="stable")
    # a value of its own after each text keeps matches inside it
    sizes = counts[order] + 1
    offsets = np.cumsum(sizes) - sizes
    at = np.repeat(ends[order] - counts[order] - offsets, sizes) + np.arange(sizes.sum())
    row = np.concatenate([words, np.zeros(1, np.uint64)])[np.minimum(at, len(words))]
    row[offsets + counts[order]] = mix(np.arange(len(counts), dtype=np.uint64) + np.uint64(1 << 40))
    tiles = _Tiles(row, shortest)
    found, k = [*tiles.short_periods(), (np.zeros(0, np.int64),) * 3], SHORT.bit_length() - 1
    short = tuple(np.concatenate(x) for x in zip(*found))
    while (long := int(np.searchsorted(-counts[order], -(2 << k), "right"))):
        found.append(tiles.octave(k, int(sizes[:long].sum()), tiles.settled(k, short)))
        k += 1
    start, stop, period = (np.concatenate(x).astype(np.int64) for x in zip(*found))
    own = tiles.primitive(start, period)
    start, stop, period = start[own], stop[own], period[own]
    text = np.searchsorted(offsets, start, "right") - 1
    start, stop, text = start - offsets[text], stop - offsets[text], order[text]
    by = np.argsort(text, kind="stable")
    return text[by], start[by], stop[by], period[by]


def _found(documents: DataFrame, shortest: int) -> DataFrame:
    """``row, doc_id, n_words, words, pieces`` of all documents; ``words`` has one space between two."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=False)
        for batch in batches:
            for first, block in text_blocks(batch.column(2)):
                words, counts = hasher(block)
                text, *parts = _pieces(words, counts, shortest)
                ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                pieces = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in parts], ["start", "stop", "period"])
                own = batch.slice(first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(counts),
                     pa.array([b" ".join((t or b"").split()) for t in block]).cast(pa.string()),
                     pa.ListArray.from_arrays(ends, pieces)], ["row", "doc_id", "n_words", "words", "pieces"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text").mapInArrow(
        find, f"row bigint, doc_id {kind}, n_words bigint, words string, pieces {PIECES}")


def _stitched(pieces: DataFrame) -> DataFrame:
    """``row, runs``: pieces of one period that share at least a period belong to one run."""
    order = Window.partitionBy("row", "period").orderBy("start", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > before - F.col("period"), F.lit(True)).cast("int")
    return (pieces.select("row", F.explode("pieces").alias("piece")).select("row", "piece.*").distinct()
            .withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
            .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                F.col("start").cast("bigint").alias("start"), (F.col("stop") - F.col("start")).cast("bigint").alias("length"),
                F.col("period").cast("bigint").alias("period")))).alias("runs")))


@F.arrow_udf(StringType())
def _collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts without the words that lie in a run after its first period."""
    out = []
    for text, own in zip(texts.to_pylist(), runs.to_pylist()):
        words = text.split(" ")
        change = np.zeros(len(words) + 1, np.int64)
        for run in own:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        kept = np.cumsum(change[:-1]) == 0
        out.append(" ".join(np.array(words, object)[kept]))
    return pa.array(out, pa.string())


def collapse_runs(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """Runs of at least two periods and ``shortest`` words in every document, and its text without the repeats.

    Returns ``doc_id, n_words, runs, collapsed``.  ``runs`` lists start (word
    number from 0), length and smallest period, in words, by start.  Of each
    run, ``collapsed`` keeps the words of the first period, unless another
    run repeats them; one space separates words.  Words are separated by
    ASCII whitespace, and case matters.  A null or empty text has no words
    and an empty ``collapsed``.  Repeated rows stay repeated; other columns
    are left out.  A task's memory grows with its longest text, by about
    8 bytes times the logarithm of the number of words for each word.
    """
    found = saved(_found(documents, shortest))
    runs = _stitched(found.where("size(pieces) > 0"))
    none = F.array().cast("array<struct<start: bigint, length: bigint, period: bigint>>")
    plain = found.where("size(pieces) = 0").select("doc_id", "n_words", none.alias("runs"), F.col("words").alias("collapsed"))
    return plain.union(found.where("size(pieces) > 0").join(runs, "row").select(
        "doc_id", "n_words", "runs", _collapsed("words", "runs")))
