"""Find the best documents for text queries, exactly.

Documents are read once to count the query's terms in them.  Blocks of
documents are then ranked for one query after another: bitmaps tell which of
the query's terms a document has, documents with the same bitmap form a group,
and no document of a group can score more than its terms' best occurrences in
the block.  Groups are scored from the highest such bound down, until the
documents found so far beat all that remain.  Scores are integers, so results
do not depend on how documents are dealt to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sketchgrade.llm.tables import saved
from sketchgrade.llm.words import WordHasher, text_blocks

#: Terms are runs of ASCII letters and digits and of characters beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Queries are answered together until they have so many different terms.
VOCABULARY = 1 << 20
#: Documents are ranked in blocks of so many.
DOCUMENTS = 1 << 16
#: Stands for a null doc_id, which comes before all others.
NULL_ID = np.iinfo(np.int64).min


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[tuple[np.ndarray, np.ndarray]]]]:
    """Ids of some queries, and each query's terms with their repeats, a bounded part at a time."""
    hasher, ids, terms, held = WordHasher(SEPARATORS), [], [], 0
    for row in queries.distinct().toLocalIterator():
        ids.append(row[0])
        terms.append(np.unique(hasher([(row[1] or "").encode()])[0], return_counts=True))
        held += len(terms[-1][0])
        if held >= VOCABULARY:
            yield ids, terms
            ids, terms, held = [], [], 0
    if ids:
        yield ids, terms


def _term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, counts``: number of terms, and which of the vocabulary a document has how often."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, words = WordHasher(SEPARATORS), sent.value
        slots = np.zeros(1 << 20, bool)
        slots[words & np.uint64(len(slots) - 1)] = True
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                hashes, n = hasher(block)
                hit = np.flatnonzero(slots[hashes & np.uint64(len(slots) - 1)])
                at = np.minimum(np.searchsorted(words, hashes[hit]), len(words) - 1)
                right = words[at] == hashes[hit]
                owner = np.searchsorted(np.cumsum(n), hit[right], "right")
                pairs, counts = np.unique(owner * len(words) + at[right], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(block) + 1) * len(words)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + len(block)], pa.array(n),
                     pa.ListArray.from_arrays(ends, pa.array((pairs % len(words)).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(counts))], ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


def _best(found: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 with their ids; the smaller id first among equals."""
    scores, ids = found
    order = np.lexsort((ids, -scores))
    order = order[scores[order] > 0][:k]
    return scores[order], ids[order]


class _Block:
    """Documents as lists by term: which have it, and what one unit of the term's weight adds to their score."""

    def __init__(self, rows: pa.Table, mean: tuple[int, int]) -> None:
        documents, terms_of_all = mean
        ids = rows["doc_id"].combine_chunks().fill_null(int(NULL_ID))
        self.ids = ids.to_numpy(zero_copy_only=False)
        n = rows["n"].to_numpy()
        terms, counts = (rows[c].combine_chunks() for c in ("terms", "counts"))
        owner = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy(zero_copy_only=False))
        terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        length = 75 + 25 * n * documents // terms_of_all
        order = np.argsort(terms, kind="stable")
        self.terms, self.owner = terms[order], owner[order]
        self.impact = (1_000_000_000 * counts // (1000 * counts + 12 * length[owner]))[order]

    def rank(self, terms: np.ndarray, weights: np.ndarray, found: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``found`` and the documents of this block that belong among its ``k`` best."""
        starts, ends = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, "right")
        present = np.zeros((len(self.ids), len(terms)), bool)
        most = np.zeros(len(terms), np.int64)
        for j, (a, b) in enumerate(zip(starts, ends)):
            if b > a:
                present[self.owner[a:b], j] = True
                most[j] = self.impact[a:b].max() * weights[j]
        masks = np.packbits(present, axis=1)
        masks = np.ascontiguousarray(masks).view(f"V{masks.shape[1]}").ravel()
        # the groups: one document stands for each distinct mask
        _, example, group = np.unique(masks, return_index=True, return_inverse=True)
        bound = present[example] @ most
        order = np.argsort(-bound[group], kind="stable")
        bounds, at, step = bound[group][order], 0, 4 * k
        while at < len(order) and bounds[at] > 0 and (len(found[0]) < k or found[0][-1] <= bounds[at]):
            some = np.sort(order[at : at + step])
            scores = np.zeros(len(some), np.int64)
            for j in np.flatnonzero(present[some].any(axis=0)):
                a, b = starts[j], ends[j]
                have = present[some, j]
                scores[have] += weights[j] * self.impact[a + np.searchsorted(self.owner[a:b], some[have])]
            found = _best((np.concatenate([found[0], scores]), np.concatenate([found[1], self.ids[some]])), k)
            at, step = at + step, 2 * step
        return found


def _ranked(documents: DataFrame, ids: list, queries: list[tuple[np.ndarray, np.ndarray]], id_type: pa.DataType, kind: str, k: int) -> DataFrame:
    spark = documents.sparkSession
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *[terms for terms, _ in queries]]))
    rows = saved(_term_counts(documents, vocabulary))
    number, total = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for r in rows.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[r[0]] = r[1]
    weight = np.array([math.floor(1000 * math.log((2 * number + 2) / (2 * n + 1))) for n in holding.tolist()])
    places = [np.searchsorted(vocabulary, terms) for terms, _ in queries]
    sent = spark.sparkContext.broadcast([(at, weight[at] * repeats) for at, (_, repeats) in zip(places, queries)])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        found, held = [(none, none)] * len(ids), []

        def settle() -> None:
            block = _Block(pa.Table.from_batches(held), (number, total))
            for i, (terms, weights) in enumerate(sent.value):
                found[i] = block.rank(terms, weights, found[i], k)
            held.clear()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= DOCUMENTS:
                settle()
        if held:
            settle()
        sizes = [len(scores) for scores, _ in found]
        scores, documents = (np.concatenate([*x, none]) for x in zip(*found))
        which = np.repeat(np.arange(len(ids)), sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(which), pa.array(ids, id_type).take(pa.array(which)),
             pa.array(documents, mask=documents == NULL_ID), pa.array(scores)], ["query", "item_id", "doc_id", "score"])

    best = rows.where("size(terms) > 0").mapInArrow(rank, f"query bigint, item_id {kind}, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of every query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id, text``; ``documents`` an integer ``doc_id`` and
    ``text``.  A term weighs more the fewer documents have it; its repeats in
    a document count less and less, and less in long documents.  Only ASCII
    letters ignore case.  Equal scores are ordered by doc_id, null first.
    Documents without any term of a query are not returned, so a query whose
    text is null or empty has no rows.  Repeated query rows are answered once;
    an id with several texts gets a ranking for each.  Repeated documents each
    take a rank.  Other columns are ignored.
    """
    kind = queries.schema["item_id"].dataType
    parts = [_ranked(documents, ids, terms, to_arrow_type(kind), kind.simpleString(), k)
             for ids, terms in _query_blocks(queries.select("item_id", "text"))]
    return reduce(DataFrame.union, parts) if parts else documents.sparkSession.createDataFrame(
        [], f"item_id {kind.simpleString()}, rank int, doc_id bigint, score bigint")
