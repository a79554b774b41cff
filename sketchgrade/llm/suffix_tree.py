"""Score texts with a probabilistic suffix tree over words.

Every text is a sequence of words and one end symbol.  A node of the tree is
a context, the last one to ``depth`` symbols before a position.  A context
seen ``least_context`` times is a candidate, however large the corpus, and it
stays when its next-symbol distribution diverges from that of the longest
shorter context by more than its parameters cost.  Each distribution is
smoothed with the shorter context's, down to word counts plus one.  A
position is scored in the longest context kept.

Counts and probabilities are tables that grow with the corpus.  The log
probability of a position is that of its word plus, for each of its contexts,
what the context leaves to symbols without an entry, plus what the entry of
context and symbol adds to that.  So a text's score is a sum over its n-grams,
each with one weight, and n-grams meet their weights in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchgrade.llm.filters import bit_filter, filter_bits, may_contain
from sketchgrade.llm.tables import discard, saved
from sketchgrade.llm.words import WordHasher, mix, text_blocks
from sketchgrade.session import checkpoint_root

#: So many words and so many n-grams, the most frequent ones, travel to every task; the others join.
SENT = 1 << 20
END = np.uint64(0x51ED270B4D2F8A35)
STEP = np.uint64(0xD1342543DE82EF95)


class _Places:
    """Finds hashes in a sorted table, -1 where they are missing.

    Hashes are spread evenly, so their highest bits lead to within a few rows
    of the place, in fewer steps than a binary search.
    """

    def __init__(self, table: np.ndarray) -> None:
        bits = max(1, len(table).bit_length())
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(table, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)
        self.table, self.size = np.append(table, np.uint64(0xFFFFFFFFFFFFFFFF)), len(table)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.starts[keys >> self.shift]
        found = self.table[at]
        later = np.flatnonzero(found < keys)
        while len(later):
            at[later] += 1
            found[later] = self.table[at[later]]
            later = later[found[later] < keys[later]]
        return np.where((found == keys) & (at < self.size), at, -1)


def extend(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Hash of each context followed by a symbol; the empty context is 0."""
    return STEP * (contexts + mix(symbols))


def _key(contexts: Column | str, symbols: Column | str) -> Column:
    """:func:`extend` for bigint columns."""
    @F.arrow_udf("bigint")
    def key(contexts: pa.Array, symbols: pa.Array) -> pa.Array:
        left, right = (x.to_numpy(zero_copy_only=False).view(np.uint64) for x in (contexts, symbols))
        return pa.array(extend(left, right).view(np.int64))

    return key(contexts, symbols)


class Symbols:
    """Texts as one sequence of word hashes with an end after each text."""

    def __init__(self) -> None:
        self.hasher = WordHasher()

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts, and each text's number of symbols."""
        hashes, counts = self.hasher(texts)
        return np.insert(hashes, np.cumsum(counts), END), counts + 1


def contexts(symbols: np.ndarray, counts: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lengths 1 to ``depth``: the hash of the symbols before each position, and whether the text has so many.

    The first symbol of a text follows an end.
    """
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(counts) - counts, counts)
    codes = mix(np.concatenate([[END], symbols]))
    hashes, power = np.zeros(len(symbols), np.uint64), np.ones(1, np.uint64)
    for length in range(1, depth + 1):
        power = power * STEP
        hashes = hashes.copy()
        hashes[length - 1 :] += codes[: len(codes) - length] * power
        yield hashes, place + 1 >= length


@dataclass
class SuffixTree:
    """``weights`` has ``key, n, weight``: hash, count and log10 weight of every n-gram that has one."""

    tokens: int
    vocabulary: int
    weights: DataFrame


def word_counts(documents: DataFrame) -> DataFrame:
    """``key, n``: hash and count of every symbol in ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, held = Symbols(), []
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                held.append(np.unique(symbols(block)[0], return_counts=True))
                if sum(len(k) for k, _ in held) > 1_000_000:
                    held = [_merged(held)]
                    if len(held[0][0]) > 500_000:
                        yield _counted(held.pop())
        if held:
            yield _counted(_merged(held))

    return (documents.select("text").mapInArrow(count, "key bigint, n bigint")
            .groupBy("key").agg(F.sum("n").alias("n")))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _counted(part: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1])], ["key", "n"])


def _followers(documents: DataFrame, grams: DataFrame, length: int, least_context: int, least_next: int,
               made: list[str]) -> DataFrame:
    """``context, symbol, n`` of all pairs seen ``least_next`` times after contexts of ``length`` symbols.

    ``grams``: the n-grams of ``length`` symbols.  A pair is as rare as its
    context and as the pair without the first symbol, so the filters drop
    only pairs that are too rare.
    """
    bits = filter_bits(grams.where(F.col("n") >= least_next).count())
    sent = documents.sparkSession.sparkContext.broadcast(
        [bit_filter(grams.where(F.col("n") >= least), "key", bits) for least in (least_context, least_next)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, (frequent, possible) = Symbols(), sent.value

        def summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
            keys, before, after, n = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(keys)
            first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order][:1]) != 0)
            return keys[order][first], before[order][first], after[order][first], np.add.reduceat(n[order], first) if len(n) else n

        def rows(part: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            # shuffle files compress a context that the row before has too
            order = np.argsort(part[1])
            return pa.RecordBatch.from_arrays([pa.array(x[order].view(np.int64)) for x in part[1:]], ["context", "symbol", "n"])

        held, size = [], 0
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                symbols, counts = read(block)
                levels = [(np.zeros(len(symbols), np.uint64), None), *contexts(symbols, counts, length)]
                (shorter, _), (hashes, valid) = levels[-2:]
                at = np.flatnonzero(valid & may_contain(frequent, hashes.view(np.int64)))
                at = at[may_contain(possible, extend(shorter[at], symbols[at]).view(np.int64))]
                held.append((extend(hashes[at], symbols[at]), hashes[at], symbols[at], np.ones(len(at), np.int64)))
                size += len(at)
                if size > 1_500_000:
                    held = [summed(held)]
                    size = len(held[0][0])
                    if size > 750_000:
                        yield rows(held.pop())
                        size = 0
        if held:
            yield rows(summed(held))

    pairs = saved(documents.select("text").mapInArrow(count, "context bigint, symbol bigint, n bigint")
                  .groupBy("context", "symbol").agg(F.sum("n").alias("n")).where(F.col("n") >= least_next), made)
    sent.destroy()
    return pairs


def grow(documents: DataFrame, counts: DataFrame, depth: int = 3, least_context: int = 16, least_next: int = 4) -> SuffixTree:
    """Learn a tree from the ``text`` of documents whose :func:`word_counts` are ``counts``.

    Contexts seen ``least_context`` times can become nodes, with an entry for
    each next symbol seen ``least_next`` times there.
    """
    checkpoint_root(documents.sparkSession)
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    nothing, made = F.lit(0).cast("bigint"), []
    # n-grams of one length: the last symbol and the context before it, the n-gram without its first symbol,
    # and the last symbol's probability in the longest context kept
    grams = saved(counts.where(F.col("n") >= least_next).select(
        _key(nothing, "key").alias("key"), nothing.alias("context"), F.col("key").alias("symbol"), "n",
        nothing.alias("suffix"), ((F.col("n") + 1) / (total + kinds + 1)).alias("p")), made)
    weights = []
    for length in range(1, depth + 1):
        found = _followers(documents, grams, length, least_context, least_next, made)
        nodes = (found.groupBy("context").agg(F.count("*").alias("kinds"), F.sum("n").alias("kept"))
                 .join(grams.where(F.col("n") >= least_context).select(
                     F.col("key").alias("context"), F.col("n").alias("seen"), F.col("suffix").alias("shorter")), "context")
                 .withColumn("share", (F.col("seen") - F.col("kept") + F.col("kinds")) / (F.col("seen") + F.col("kinds"))))
        parents = grams.select(F.col("context").alias("shorter"), "symbol", F.col("key").alias("suffix"), F.col("p").alias("parent"))
        rows = saved(found.join(nodes, "context").join(parents, ["shorter", "symbol"]).select(
            "context", "symbol", "n", "suffix", "parent", "seen", "share",
            (F.col("n") / (F.col("seen") + F.col("kinds")) + F.col("share") * F.col("parent")).alias("own")), made)
        gain = F.sum(F.col("n") * F.log(F.col("own") / F.col("parent"))) + (F.max("seen") - F.sum("n")) * F.log(F.max("share"))
        kept = saved(rows.groupBy("context").agg(
            F.max("seen").alias("n"), F.log10(F.max("share")).alias("weight"),
            (gain > 0.5 * F.log(F.max("seen")) * F.count("*")).alias("stays")).where("stays").drop("stays"), made)
        left = kept.select("context", F.col("weight").alias("left"))
        grams = saved(rows.join(left, "context", "left").select(
            _key("context", "symbol").alias("key"), "context", "symbol", "n", "suffix",
            F.when(F.col("left").isNull(), F.col("parent")).otherwise(F.col("own")).alias("p"),
            (F.log10(F.col("own") / F.col("parent")) - F.col("left")).alias("weight")), made)
        weights += [kept.select(F.col("context").alias("key"), "n", "weight"),
                    grams.where("weight is not null").select("key", "n", "weight")]
    tree = SuffixTree(total, kinds, saved(reduce(DataFrame.union, weights).groupBy("key").agg(
        F.max("n").alias("n"), F.sum("weight").alias("weight"))))
    discard(documents.sparkSession, made)
    return tree


def _arrays(rows: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and their values."""
    table = rows.select("key", value).toPandas()
    keys = table["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table[value].to_numpy()[order]


def _least_sent(rows: DataFrame, tokens: int) -> int:
    """Smallest count from 2 that no more than ``SENT`` rows reach; of ``tokens``, few rows can have more than their share."""
    share = max(2, -(-tokens // SENT))
    sizes = rows.groupBy(F.least("n", F.lit(share)).alias("n")).count().where("n > 1").orderBy(F.desc("n")).collect()
    least, sent = share, 0
    for n, size in sizes:
        sent += size
        if sent > SENT:
            break
        least = n
    return least


def score(documents: DataFrame, tree: SuffixTree, counts: DataFrame, depth: int = 3) -> DataFrame:
    """Score whole texts (null: empty) with a tree and the word counts it was grown from.

    Returns, per input row, ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``base_score`` (log10 probability from smoothed word
    counts alone) and ``score`` (the tree's).  Repeated rows stay repeated.
    """
    checkpoint_root(documents.sparkSession)
    often_word, often_gram = (F.col("n") >= _least_sent(rows, tree.tokens) for rows in (counts, tree.weights))
    unit = float(np.log10(tree.tokens + tree.vocabulary + 1))
    sent = documents.sparkSession.sparkContext.broadcast(
        (_arrays(counts.where(often_word), "n"), _arrays(tree.weights.where(often_gram), "weight"),
         bit_filter(tree.weights, "key", filter_bits(tree.weights.count()))))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, ((words, seen), (grams, weights), weighted) = Symbols(), sent.value
        logs, word_places, gram_places = np.log10(seen + 1.0), _Places(words), _Places(grams)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, block in text_blocks(batch.column(2)):
                symbols, counts = read(block)
                row = np.repeat(np.arange(len(block)), counts)
                at = word_places(symbols)
                rare = at < 0
                known = np.bincount(row[~rare], minlength=len(block))
                base = np.bincount(row[~rare], logs[at[~rare]], len(block)) - unit * counts
                total, keys, owner = base.copy(), [symbols[rare]], [row[rare]]
                for length, (hashes, valid) in enumerate(contexts(symbols, counts, depth), 1):
                    # a longer context is the n-gram that ended one position before
                    for found in [hashes, extend(hashes, symbols)][length > 1 :]:
                        hit = np.flatnonzero(valid & may_contain(weighted, found.view(np.int64)))
                        at = gram_places(found[hit])
                        total += np.bincount(row[hit[at >= 0]], weights[at[at >= 0]], len(block))
                        keys.append(found[hit[at < 0]])
                        owner.append(row[hit[at < 0]])
                # the rare words and n-grams of a text, each once with its count
                keys, owner = np.concatenate(keys), np.concatenate(owner)
                order = np.lexsort((keys, owner))
                keys, owner = keys[order], owner[order]
                new = np.flatnonzero((np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(owner, prepend=-1) != 0))
                n = np.diff(new, append=len(keys))
                own = ids[first : first + len(block)]
                none = len(new)
                summary = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([x, np.zeros(none, x.dtype)])) for x in
                     (counts, base, total, known.astype(np.int64))] + [pa.concat_arrays(
                         [batch.column(1)[first : first + len(block)].cast(id_type), pa.nulls(none, id_type)])],
                    names=["tokens", "base", "score", "known", "doc_id"],
                    mask=pa.array(np.arange(len(block) + none) >= len(block)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([own, own[owner[new]]])),
                     pa.array(np.concatenate([mix(own.view(np.uint64)), keys[new]]).view(np.int64)),
                     pa.array(np.concatenate([np.zeros(len(block), np.int32), n.astype(np.int32)])), summary],
                    ["row", "key", "n", "summary"])

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = to_arrow_type(documents.schema["doc_id"].dataType)
    parts = (documents.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text").mapInArrow(
        scored, "row bigint, key bigint, n int, summary struct<tokens: bigint, base: double, score: double, "
                f"known: bigint, doc_id: {kind}>"))
    table = counts.where(~often_word).select("key", F.col("n").alias("seen"), F.lit(0.0).alias("weight")).union(
        tree.weights.where(~often_gram).select("key", F.lit(0).cast("bigint"), "weight"))
    seen = F.coalesce(F.col("seen"), F.lit(0))
    rare_log = F.sum(F.col("n") * F.log10(seen + 1))
    rare_weight = F.sum(F.col("n") * F.coalesce(F.col("weight"), F.lit(0.0)))
    sums = (parts.join(table, "key", "left").groupBy("row").agg(
        F.max("summary.doc_id").alias("doc_id"), F.count("summary").alias("copies"),
        F.sum("summary.tokens").alias("tokens"),
        (F.sum("summary.known") + F.sum(F.when(seen > 0, F.col("n")).otherwise(0))).alias("known"),
        (F.sum("summary.base") + rare_log).alias("base"),
        (F.sum("summary.score") + rare_log + rare_weight).alias("score")))
    one = [(F.col(c) / F.col("copies")) for c in ("tokens", "known", "base", "score")]
    return sums.select("doc_id", one[0].cast("bigint").alias("n_tokens"), one[1].cast("bigint").alias("n_known"),
                       one[2].alias("base_score"), one[3].alias("score"),
                       F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
