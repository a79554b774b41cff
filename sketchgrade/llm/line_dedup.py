"""Remove lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join over the word sets of lines.  Words are put in
one order, rare ones first, so two sets with a Jaccard similarity of at least
``threshold`` share a word among their first few (the prefix).  Sets meet on
prefix words, pairs whose sizes or remaining words cannot reach the threshold
are dropped, and the rest are verified.

All texts are cut into words once; later steps read the words' hashes.  Only
lines of candidate pairs are read again, so that no table of all words has to
be kept.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchgrade.llm.tables import discard, saved
from sketchgrade.session import checkpoint_root

#: A lookup table has a byte for each of up to 2^24 slots.
MAX_SLOT_BITS = 24
#: Slots of a lookup table are put in order by groups of so many bits.
GROUP_BITS = 10
#: Values of a lookup table have so many bits.
VALUE_BITS = 7
PARITY = ["parity_a", "parity_b"]


def _slot_bits(entries: int) -> int:
    """Size of a lookup table in which most of ``entries`` have a slot of their own."""
    return min(MAX_SLOT_BITS, max(GROUP_BITS, (2 * entries).bit_length()))


def _lookup_table(values: DataFrame, bits: int) -> DataFrame:
    """One row with ``values`` (``slot``, ``value`` from 0 to 127) as an array of bytes; other slots have 0."""
    packed = F.shiftleft("id", 8).bitwiseOR(F.coalesce("value", F.lit(0)).cast("bigint"))
    groups = (values.sparkSession.range(1 << bits).join(values, F.col("id") == F.col("slot"), "left")
              .groupBy(F.shiftright("id", GROUP_BITS).alias("group")).agg(F.sort_array(F.collect_list(packed)).alias("packed"))
              .select("group", F.transform("packed", lambda x: x.bitwiseAND(F.lit(127)).cast("tinyint")).alias("bytes")))
    return groups.agg(F.sort_array(F.collect_list(F.struct("group", "bytes"))).alias("groups")).select(F.flatten("groups.bytes").alias("table"))


def _slot(hashed: Column, bits: int) -> Column:
    return hashed.bitwiseAND(F.lit((1 << bits) - 1)).cast("int")


def _filter_table(hashes: DataFrame, column: str, bits: int) -> DataFrame:
    """A lookup table for :func:`_may_contain`, with every bit of its values in use."""
    return _lookup_table(hashes.groupBy(_slot(F.col(column), bits).alias("slot")).agg(F.bit_or(_value_bit(F.col(column))).alias("value")), bits)


def _may_contain(table: Column, hashed: Column, bits: int) -> Column:
    """False for all but a few of the hashes that a filter table was not made from."""
    return F.get(table, _slot(hashed, bits)).cast("int").bitwiseAND(_value_bit(hashed)) != 0


def _value_bit(hashed: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), (F.shiftrightunsigned(hashed, 32) % VALUE_BITS).cast("int"))


def _lines(documents: DataFrame) -> DataFrame:
    """Every line as ``doc_id``, ``row`` (hash of id and text), ``line`` and ``content``."""
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.split("text", "\n").alias("lines"))
    return rows.select("doc_id", "row", F.posexplode("lines").alias("line", "content"))


def _words() -> Column:
    """Hashes of a line's words in lower case, repeats included."""
    content = F.lower("content")
    for blank in "\t\v\f\r":
        content = F.replace(content, F.lit(blank), F.lit(" "))
    return F.array_remove(F.transform(F.split(content, " "), lambda word: F.xxhash64(word)), F.xxhash64(F.lit("")))


def _line_sets(lines: DataFrame, threshold: float, made: list[str]) -> DataFrame:
    """Every line's place and word set: its hash, size, prefix, and the parity of its words' bits.

    There are 128 bits in two halves: with fewer, long lines that have little
    in common look alike, and such pairs grow with the square of the lines.

    A word's highest byte says how many lines have words of its slot: 0 for
    one, then 4 more for each doubling.  Once in order, prefix words keep the
    next 31 bits: words that these do not tell apart only add candidates.
    """
    bits = _slot_bits(lines.count())
    counts = lines.select(F.explode("words").alias("word")).groupBy(_slot(F.col("word"), bits).alias("slot")).count()
    ranks = saved(_lookup_table(counts.select("slot", F.least(F.floor(F.log2("count") * 4), F.lit(127)).alias("value")), bits), made)

    def ranked(word: Column) -> Column:
        return F.shiftleft(F.get("ranks", _slot(word, bits)).cast("bigint"), 56).bitwiseOR(F.shiftrightunsigned(word, 8))

    size = F.size("words")
    needed = F.ceil(size * threshold - 1e-9).cast("int")

    def parity(half: int) -> Column:
        return F.aggregate("words", F.lit(0).cast("bigint"), lambda found, word: F.when(
            word.bitwiseAND(F.lit(64)) == 64 * half, found.bitwiseXOR(F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), word.bitwiseAND(F.lit(63)).cast("int")))).otherwise(found))

    return (lines.withColumn("ranks", ranks.scalar())
            .select(F.struct("doc_id", "line", "row").alias("place"), F.sort_array(F.transform("words", ranked)).alias("words"))
            .select("place", F.xxhash64("words").alias("set"), size.alias("n"), parity(0).alias("parity_a"), parity(1).alias("parity_b"),
                    F.transform(F.slice("words", 1, size - needed + 1), lambda word: F.shiftright(word, 25).bitwiseAND(
                        F.lit((1 << 31) - 1)).cast("int")).alias("prefix")))


def _prefix_words(sets: DataFrame) -> DataFrame:
    """One row per prefix word of a set.

    No number is null, so Spark adds no filters of its own, plans both sides
    of a join alike and shuffles the rows once for both.
    """
    return sets.select(*[F.coalesce(name, F.lit(0)).alias(name) for name in ("number", "n", *PARITY)],
                       F.posexplode("prefix").alias("at", "word"))


def _candidates(earlier: DataFrame, later: DataFrame, threshold: float, made: list[str]) -> DataFrame:
    """Pairs of sets that share a prefix word and can be similar, by their numbers ``one`` and ``two``.

    A set whose number is inverted (below 0) is only ever the earlier one.
    """
    a, b = earlier.alias("a"), later.alias("b")
    one = F.col("a.number").bitwiseXOR(F.shiftright("a.number", 63))
    both = F.col("a.n") + F.col("b.n")
    reachable = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) + F.least("a.at", "b.at")
    # words in one set only each flip one bit, so no more bits differ than words may
    differing = sum(F.bit_count(F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}"))) for half in PARITY)
    return saved(a.join(b, (F.col("a.word") == F.col("b.word")) & (one < F.col("b.number"))
                   & (differing <= both * ((1 - threshold) / (1 + threshold)) + 1e-9)
                   & (F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * threshold - 1e-9)
                   & (reachable >= both * (threshold / (1 + threshold)) - 1e-9))
            .select(one.alias("one"), F.col("b.number").alias("two")).distinct(), made)


def _verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, threshold: float, made: list[str]) -> DataFrame:
    """For every ``two`` with a similar ``one``, the earliest as ``match``."""
    spot, own = F.xxhash64("row", "line"), []
    wanted = saved(pairs.select(F.explode(F.array("one", "two")).alias("number")).distinct()
                   .join(sets.select("number", F.xxhash64("place.row", "place.line").alias("spot")), "number"), own)
    bits = _slot_bits(wanted.count())
    known = saved(_filter_table(wanted, "spot", bits), own)
    # lines that no pair names leave before they are cut into words and shuffled
    content = saved(_lines(documents).where(_may_contain(known.scalar(), spot, bits))
                    .select(spot.alias("spot"), F.array_distinct(_words()).alias("words"))
                    .join(wanted, "spot").select("number", "words").dropDuplicates(["number"]), own)
    shared = F.size(F.array_intersect("x.words", "y.words"))
    similarity = shared / (F.size("x.words") + F.size("y.words") - shared)
    matches = saved(pairs.join(content.alias("x"), F.col("one") == F.col("x.number"))
                   .join(content.alias("y"), F.col("two") == F.col("y.number"))
                   .select("two", "one", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
                   .groupBy("two").agg(F.min(F.struct("one", "similarity")).alias("match")), made)
    discard(pairs.sparkSession, own)
    return matches


def repeated_lines(documents: DataFrame, threshold: float = 0.8, min_words: int = 5) -> DataFrame:
    """Lines whose word set is similar to that of an earlier line.

    Earlier means a smaller doc_id (null first), then the line's number.
    Returns ``doc_id``, ``row`` (hash of id and text), ``line`` (from 0) and
    an earlier similar line as ``first_doc_id``, ``first_line``,
    ``similarity``.  Lines of fewer than ``min_words`` words never repeat;
    null texts have no lines.  Fully repeated rows count as one.  Case does
    not matter.
    """
    spark, made, words, prefixes = documents.sparkSession, [], [], []
    checkpoint_root(spark)
    lines = saved(_lines(documents).select("doc_id", "row", "line", _words().alias("words"))
                  .select("doc_id", "row", "line", F.size("words").alias("n_words"), F.array_distinct("words").alias("words")), words)
    found = saved(_line_sets(lines.where(F.col("n_words") >= min_words), threshold, words), prefixes)
    discard(spark, words)
    # every set once, at its first place; numbers follow the order of places
    sets = saved(found.groupBy("set").agg(F.min(F.struct("place", "n", *PARITY, "prefix")).alias("first"), F.count("*").alias("lines"))
                 .select("set", "lines", "first.*").repartitionByRange("place").sortWithinPartitions("place")
                 .withColumn("number", F.monotonically_increasing_id()), made)
    found = saved(found.select("set", "place"), made)
    discard(spark, prefixes)

    # first against the earliest set that has the word, which settles large groups of near copies,
    # then the sets still without a match against all
    tokens = _prefix_words(sets).repartition("word")
    leads = tokens.groupBy("word").agg(F.min(F.struct("number", "n", *PARITY, "at")).alias("lead")).select("word", "lead.*")
    led = _verified(_candidates(leads, tokens, threshold, made), sets, documents, threshold, made)
    settled = led.select(F.col("two").alias("number"), F.lit(True).alias("settled"))
    tokens = _prefix_words(sets.join(settled, "number", "left").withColumn(
        "number", F.when(F.col("settled"), F.bitwise_not("number")).otherwise(F.col("number"))))
    rest = _verified(_candidates(tokens, tokens, threshold, made), sets, documents, threshold, made)

    # a set with a match comes after it with all its lines; any other keeps its first line
    matches = led.union(rest).select(F.col("two").alias("number"), "match.*").join(
        sets.select(F.col("number").alias("one"), F.col("place").alias("source")), "one")
    sources = (sets.select("set", "number", "lines", F.col("place").alias("own")).join(matches, "number", "left")
               .where("lines > 1 or source is not null"))
    earlier = F.coalesce("source", "own")
    repeated = saved(found.select("set", "place").join(sources, "set").where("source is not null or place > own").distinct()
                     .select("place.*", earlier["doc_id"].alias("first_doc_id"), earlier["line"].alias("first_line"),
                             F.coalesce("similarity", F.lit(1.0)).alias("similarity")))
    discard(spark, made)
    return repeated


def remove_repeated_lines(documents: DataFrame, threshold: float = 0.8, min_words: int = 5) -> DataFrame:
    """Documents without their repeated lines; columns stay, ``n_chars`` is counted anew.

    A document that loses every line is left out.  Null texts stay; repeated
    rows lose the same lines.
    """
    row, gone = (f"{name}_{uuid4().hex}" for name in ("row", "gone"))
    removed = repeated_lines(documents, threshold, min_words).groupBy(F.col("row").alias(row)).agg(F.collect_set("line").alias(gone))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i))
    joined = documents.withColumn(row, F.xxhash64("doc_id", "text")).join(removed, row, "left")
    cleaned = (joined.where(F.col(gone).isNull() | (F.size(gone) < F.size(F.split("text", "\n"))))
               .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned.select(documents.columns)
