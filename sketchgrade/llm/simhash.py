"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has a bit set where more than half of a text's word shingles
have it set in their XXH64.  Two fingerprints link when few bits differ.

Finding links without comparing all pairs uses distances to reference
fingerprints (pivots).  Flipping one bit moves every distance by one, so
fingerprints within ``max_bits`` have distances within ``max_bits`` to every
pivot.  The pivots are a base and copies of it with one two-bit block
inverted.  How a distance compares with the base's distance then depends on
that block alone, so ``max_bits`` flips leave all but ``max_bits`` groups of
these differences as they were.  Rows meet in an equi-join on the groups
that can be unchanged, pairs whose distance tables differ by more than
``max_bits`` anywhere are dropped, and the rest are verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchgrade.llm.graph import connected_components
from sketchgrade.llm.words import text_blocks
from sketchgrade.session import checkpoint_root

BASE = 0x5A17C3960FB4E82D
#: Fingerprints sharing a join key beyond which they link through one-bit neighbours.
CROWDED = 64


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(shingle_words, len(words)) - 1
    ends = ends[span:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends)], np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text as a bigint.

    A-Z are lower-cased; shingles of ``shingle_words`` words count as often as
    they occur.  A text with fewer words is one shingle; null, empty and blank
    texts give zero.
    """
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(text, shingle_words)
                         for _, block in text_blocks(texts) for text in block], pa.int64())

    return simhash(text)


def pivots() -> list[int]:
    """The base and its 32 copies with one two-bit block inverted, as signed 64-bit integers."""
    values = [BASE] + [BASE ^ (3 << 2 * block) for block in range(32)]
    return [v - (1 << 64) if v >> 63 else v for v in values]


def distance_table(fingerprints: DataFrame) -> DataFrame:
    """Add ``distances``: Hamming distances of ``fp`` to every pivot."""
    return fingerprints.withColumn("distances", F.array(*[
        F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))).cast("tinyint") for p in pivots()]))


def _with_join_keys(tables: DataFrame, max_bits: int) -> DataFrame:
    """One row per ``key``, of which two fingerprints within ``max_bits`` share one at least.

    The 32 distance differences form ``max_bits + 3`` groups; a key holds the
    three groups it assumes unchanged.
    """
    members = np.array_split(np.arange(1, 33), max_bits + 3)
    names = [f"group_{g}" for g in range(len(members))]
    packed = tables.withColumns({
        name: F.concat(*[(F.col("distances")[b] - F.col("distances")[0] + 2).cast("string") for b in blocks.tolist()])
        for name, blocks in zip(names, members)})
    keys = [F.xxhash64(F.lit(i), *chosen) for i, chosen in enumerate(combinations(names, 3))]
    return packed.select("fp", "distances", F.explode(F.array(*keys)).alias("key"))


def links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``a, b`` whose components are those of all pairs within ``max_bits``.

    ``fingerprints`` has distinct values ``fp``.  A key shared by few
    fingerprints yields its verified pairs.  One shared by more than
    ``CROWDED`` (a large group of near copies) would yield a quadratic number,
    so its members also meet at the values one bit away from them: those who
    meet are at most two bits apart, and all who are two apart meet.  For
    other values of ``max_bits`` every pair is compared.
    """
    checkpoint_root(fingerprints.sparkSession)
    keyed = _with_join_keys(distance_table(fingerprints), max_bits)
    shared = (keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    keyed = keyed.join(shared, "key").checkpoint()
    few = keyed.where(F.col("n") <= CROWDED) if max_bits == 2 else keyed
    a, b = few.alias("a"), few.select("key", "fp", "distances").alias("b")
    apart = F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y))
    pairs = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp"))
                    & (F.array_max(apart) <= max_bits)
                    & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits))
             .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")))
    if max_bits != 2:
        return pairs.distinct()
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    hubs = (keyed.where(F.col("n") > CROWDED).select("fp").distinct()
            .select("fp", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("hub"))
            .groupBy("hub").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
            .select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b"))
    return pairs.union(hubs).distinct()


def groups(documents: DataFrame, max_bits: int = 2, shingle_words: int = 3,
           id_column: str = "doc_id") -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Returns the id column, ``fp`` (bigint), ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over links.  Rows without
    words have fingerprint zero and link like others; repeated rows stay;
    a null id is never the smallest unless the group has no other.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.select(id_column, fingerprint("text", shingle_words).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min(id_column).alias("least"))
    linked = connected_components(links(distinct.select("fp"), max_bits))
    labelled = (distinct.join(linked, distinct.fp == linked.node, "left")
                .select("fp", "least", F.coalesce("component", "fp").alias("component")))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    member = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(member, "fp").select(
        id_column, "fp", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame, max_bits: int = 2, shingle_words: int = 3) -> DataFrame:
    """Documents without near duplicates: of each group the row with the smallest doc_id stays.

    Of several rows with that id, the one with the smallest hash of its text
    stays, and of rows that are equal in both, one.
    """
    checkpoint_root(documents.sparkSession)
    tie = F.xxhash64("text")
    prints = documents.select("doc_id", tie.alias("tie"), fingerprint("text", shingle_words).alias("fp")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "tie")
    distinct = prints.groupBy("fp").agg(F.min(order).alias("least"))
    linked = connected_components(links(distinct.select("fp"), max_bits))
    first = (distinct.join(linked, distinct.fp == linked.node, "left")
             .groupBy(F.coalesce("component", "fp").alias("component")).agg(F.min("least").alias("least")))
    stays = first.select(F.xxhash64("least.doc_id", "least.tie").alias("_row"))
    row = F.xxhash64(F.col("doc_id"), tie)
    repeated = prints.groupBy(F.xxhash64("doc_id", "tie").alias("_row")).agg(F.count("*").alias("n")).where("n > 1")
    kept = documents.withColumn("_row", row).join(stays, "_row", "left_semi")
    single = kept.join(repeated, "_row", "left_anti")
    return single.unionByName(kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).drop("_row")
