"""Training-text operators against brute force, round trips and known answers, on rows made up here."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sketchgrade.llm import (chat, decontaminate, language, line_dedup, mixture, quality, simhash, suffix_tree,
                             toxicity, weighted_sampling)
from sketchgrade.llm.words import BLOCK, WordHasher

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, component string"
WORDS = ["ba", "do", "ki", "lu", "mé", "no", "pa", "ri", "su", "ta", "vo", "ze"]


def made_text(rng, n, letters=WORDS):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, an edited copy, odd rows and columns named like the operators' own."""
    rng = random.Random(5)
    texts = [made_text(rng, 60) + "\n" + made_text(rng, 30) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", None, "", " \t\n", "short", texts[2]]
    rows = [(i, t, ["aa", "bb"][i % 2], f"s{i % 4}" if i % 9 else None, 0, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_word_hashes_do_not_depend_on_blocks():
    hasher = WordHasher()
    long = b"Alpha beta " * (BLOCK // 8)
    hashes, counts = hasher([b"ALPHA beta", None, long, b"beta"])
    assert counts.tolist() == [2, 0, 2 * (BLOCK // 8), 1]
    assert len(np.unique(hashes)) == 2 and hashes[0] == hashes[2] and hashes[-1] == hashes[1]


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    values = {centre ^ (1 << a) ^ (1 << b) for a in range(0, 40, 2) for b in range(0, 30)}  # a crowded group
    values |= {v ^ 3 for v in [rng.getrandbits(64) for _ in range(40)]} | {rng.getrandbits(64) for _ in range(200)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    edges = simhash.links(spark.createDataFrame([(v,) for v in signed], "fp bigint"))
    found = {r.node: r.component for r in simhash.connected_components(edges).collect()}
    parent = {v: v for v in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    assert all(found.get(v, v) == root(v) for v in signed)


def test_one_document_per_group_stays(docs):
    kept = [r.doc_id for r in simhash.keep_one_per_group(docs).collect()]
    assert 0 in kept and 30 not in kept and kept.count(3) == 1 and 36 not in kept


def test_tiles_take_the_longest_match_first():
    a, b = np.array([0, 1, 2, 20, 21, 2]), np.array([5, 6, 7, 0, 1, 0])
    assert sorted(decontaminate.tile(a, b, 5)) == [(0, 5, 7), (20, 0, 5)]


def test_reordered_benchmark_text_is_found(spark, docs):
    rng = random.Random(9)
    first, second = made_text(rng, 20), made_text(rng, 20)
    more = spark.createDataFrame([(100, made_text(rng, 50) + " " + second + " " + first, "aa", "s", 0, "", "")], SCHEMA)
    items = spark.createDataFrame([(1, first + " " + second), (2, made_text(rng, 30)), (3, None), (4, "")],
                                  "item_id bigint, text string")
    hits = decontaminate.benchmark_overlaps(docs.union(more), items).collect()
    assert [(h.doc_id, h.item_id, h.coverage) for h in hits] == [(100, 1, 1.0)]
    assert decontaminate.remove_contaminated(docs.union(more), items).count() == docs.count()


def test_short_benchmark_text_is_found(spark):
    documents = spark.createDataFrame([(1, "a Blue  moon rose late"), (2, "a moon, blue"), (3, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "blue moon"), (2, "late"), (3, "moon rose late today"), (4, " ")], "item_id bigint, text string")
    hits = decontaminate.benchmark_overlaps(documents, items).collect()
    assert sorted((h.doc_id, h.item_id, h.tiles[0].word) for h in hits) == [(1, 1, 1), (1, 2, 4)]


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", "\\[INST]", "a\\", "\\\\</s>\\", "[INST", " x ", "[ROLE] a [TEXT]"])
@pytest.mark.parametrize("role", ["user", "assistant", "system", "", "tool [TEXT] x"])
def test_formatted_turns_read_back(role, text):
    formatted, start, end = chat.format_turn(role, text)
    assert [t[:2] for t in chat.parse(formatted * 2)] == [(role, text)] * 2
    assert chat.unescape(formatted[start:end]) == text


def test_conversation_digests(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "b</s>"), (1, 0, "user", None), (2, 0, "assistant", "c")],
                                  "conv_id bigint, turn bigint, role string, text string")
    rows = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert rows[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nb</s>\n").hexdigest()
    assert rows[1].loss_sha256 == hashlib.sha256(b"b</s>").hexdigest() and rows[1].loss_chars == 5


def test_suffix_tree_scores(docs):
    counts = suffix_tree.word_counts(docs).checkpoint()
    tree = suffix_tree.grow(docs, counts, least_context=3, least_next=2)
    rows = suffix_tree.score(docs, tree, counts).collect()
    assert len(rows) == docs.count() and sum(r.n_tokens for r in rows) == tree.tokens
    seen = Counter(w for r in docs.collect() for w in [*(r.text or "").lower().encode().split(), None])
    scale = sum(seen.values()) + len(seen) + 1
    by = {r.doc_id: r for r in rows}
    assert by[33].base_score == pytest.approx(np.log10((seen[None] + 1) / scale))
    assert sum(r.score for r in rows) >= sum(r.base_score for r in rows)


def test_hashes_are_found_in_a_table():
    rng = np.random.default_rng(4)
    for size in (0, 1, 3, 5000):
        table = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
        keys = np.concatenate([table, rng.integers(0, 1 << 64, 100, dtype=np.uint64), np.array([0, (1 << 64) - 1], np.uint64)])
        places = {key: at for at, key in enumerate(table.tolist())}
        assert suffix_tree._Places(table)(keys).tolist() == [places.get(key, -1) for key in keys.tolist()]


def test_words_join_only_beyond_what_tasks_can_hold(spark, monkeypatch):
    """In a corpus of 2^32 words, a thousand words seen three times each still fit into every task; counts are made up."""
    counts = spark.range(1000).select(F.col("id").alias("key"), F.lit(3).cast("bigint").alias("n"))
    assert suffix_tree._least_sent(counts, 1 << 32) == 3
    monkeypatch.setattr(suffix_tree, "SENT", 999)
    assert suffix_tree._least_sent(counts, 1 << 32) > 3


@pytest.mark.parametrize("sent", [1, 20])
def test_scores_do_not_depend_on_what_is_sent(docs, monkeypatch, sent):
    counts = suffix_tree.word_counts(docs).checkpoint()
    tree = suffix_tree.grow(docs, counts, least_context=3, least_next=2)

    def scores():
        rows = sorted(suffix_tree.score(docs, tree, counts).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
        return [r[:3] for r in rows], [x for r in rows for x in r[3:]]

    (ids, found) = scores()
    monkeypatch.setattr(suffix_tree, "SENT", sent)
    few, other = scores()
    assert ids == few and found == pytest.approx(other)


def test_phrases_are_learnt_in_a_large_corpus(spark):
    """A phrase seen 40 times counts as much among 2 million other words as among few."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(50)]
    phrase = spark.createDataFrame([(i, f"{rng.choice(words)} grolk plim vask") for i in range(40)],
                                   "doc_id bigint, text string")
    other = spark.createDataFrame([(100 + i, " ".join(rng.choices([*words, "plim", "vask"], k=2000))) for i in range(1000)],
                                  phrase.schema)
    once = spark.createDataFrame([(1, "grolk plim vask")], phrase.schema)
    ends = []
    for corpus in (phrase.union(other.limit(20)), phrase.union(other)):
        counts = suffix_tree.word_counts(corpus).checkpoint()
        row = suffix_tree.score(once, suffix_tree.grow(corpus, counts), counts).first()
        ends.append(row.score - row.base_score)
    assert min(ends) > 2


def test_suffix_tree_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["a b c", "b a", "c c a d"]) for _ in range(20)) for _ in range(60)]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    counts = suffix_tree.word_counts(corpus).checkpoint()
    asked = ["a b c a b", "d d zz a", "", "b a c c a d"]
    found = suffix_tree.score(spark.createDataFrame(list(enumerate(asked)), corpus.schema), suffix_tree.grow(corpus, counts), counts)

    seen, after = Counter(), {}
    for text in texts:
        row = [None, *text.split(), None]
        seen.update(row[1:])
        for i in range(1, len(row)):
            for length in range(1, min(i, 3) + 1):
                after.setdefault(tuple(row[i - length : i]), Counter())[row[i]] += 1
    scale, kept = sum(seen.values()) + len(seen) + 1, {}

    def probability(context, symbol):
        if not context:
            return (seen[symbol] + 1) / scale
        if context not in kept:
            return probability(context[1:], symbol)
        share, own = kept[context]
        return own.get(symbol, share * probability(context[1:], symbol))
    for context in sorted(after, key=len):
        total, nexts = sum(after[context].values()), {s: n for s, n in after[context].items() if n >= 4}
        if total >= 16 and nexts:
            share = (total - sum(nexts.values()) + len(nexts)) / (total + len(nexts))
            shorter = {s: probability(context[1:], s) for s in nexts}
            own = {s: n / (total + len(nexts)) + share * shorter[s] for s, n in nexts.items()}
            gain = sum(n * np.log(own[s] / shorter[s]) for s, n in nexts.items()) + (total - sum(nexts.values())) * np.log(share)
            if gain > 0.5 * np.log(total) * len(nexts):
                kept[context] = share, own
    assert {len(c) for c in kept} == {1, 2, 3}
    for r in found.collect():
        row = [None, *asked[r.doc_id].split(), None]
        assert r.score == pytest.approx(sum(np.log10(probability(tuple(row[max(0, i - 3) : i]), row[i])) for i in range(1, len(row))))


def test_toxic_words_are_learnt(spark):
    rng = random.Random(3)
    texts = [(i, made_text(rng, 40) + (" grolk!" if i % 4 == 0 else "")) for i in range(400)]  # an invented insult
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = documents.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(documents, labels)
    rows = documents.where("doc_id >= 300").select("doc_id", toxicity.toxicity("text", model).alias("p")).collect()
    assert all((r.p >= 0.5) == (r.doc_id % 4 == 0) for r in rows)


def test_toxic_pairs_are_learnt(spark):
    """Two invented words, each as common in toxic as in clean texts, decide the label together."""
    rng = random.Random(6)
    texts = []
    for i in range(1200):
        words = [f"w{rng.randrange(300)}" for _ in range(30)] + ["grolk"] * (i % 4 in (0, 1)) + ["vimmer"] * (i % 4 in (0, 2))
        texts.append((i, " ".join(rng.sample(words, len(words))), int(i % 4 in (0, 3))))
    documents = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(documents.drop("toxic"), documents.where("doc_id < 900").select("doc_id", "toxic"))
    rows = documents.where("doc_id >= 900").select("toxic", toxicity.toxicity("text", model).alias("p")).collect()
    assert sum((r.p >= 0.5) == r.toxic for r in rows) > 0.9 * len(rows)


def test_languages(spark):
    rng = random.Random(4)
    rows = [(i, made_text(rng, 30, WORDS[:6] if i % 2 else WORDS[6:]), ["even", "odd"][i % 2]) for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    models = language.fit_languages(documents.where("doc_id < 80"))
    odd = spark.createDataFrame([(200, None, None), (201, "12 34 !", None), (202, "\u00bd \u00b2 \u2167 \u2460", None)], documents.schema)
    found = documents.union(odd).select("doc_id", "lang", language.identify("text", models).alias("x")).collect()
    assert all(r.x.language == (r.lang or "und") and r.x.rejected == (r.lang is None) for r in found)


def test_every_language_is_learnt(spark):
    """Long texts, many languages and a large group of copies leave no language out."""
    rng = random.Random(7)
    rows = [(made_text(rng, 3000, WORDS[:6]), "long"), *[(made_text(rng, 30, WORDS[6:]), "short") for _ in range(20)]]
    rows += [(rows[1][0], "short")] * 300
    rows += [(made_text(rng, 30, [chr(0x4E00 + 10 * i + j) for j in range(10)]), f"l{i}") for i in range(40)]
    documents = spark.createDataFrame(rows, "text string, lang string")
    models = language.fit_languages(documents, chars=2_000)
    assert set(models.languages) == {r[1] for r in rows}
    found = documents.distinct().select("lang", language.identify("text", models).alias("x")).collect()
    assert all(r.x.language == r.lang for r in found)


def test_mix_meets_targets(docs):
    rows = mixture.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 1
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    order = mixture.training_order(mixture.mix_sources(docs)).collect()
    assert sum(r.words for r in order) == sum(r.taken for r in rows)
    assert all(a.position <= b.position for a, b in zip(order, order[1:]))


def test_fingerprints_estimate_weighted_jaccard(docs):
    rows = weighted_sampling.fingerprints(docs.select("doc_id", "text"), samples=32)
    assert rows.count() == docs.count()
    a, b = rows.alias("a"), rows.alias("b")
    near = {(r[0], r[1]): r[2] for r in a.join(b, F.col("a.doc_id") <= F.col("b.doc_id")).select(
        "a.doc_id", "b.doc_id", weighted_sampling.likeness("a.fingerprint", "b.fingerprint")).collect()}
    assert near[0, 30] == 1 and near[32, 33] == 1 and near[1, 31] > 0.8 and near[5, 6] < 0.4


def test_repeated_lines(docs):
    rows = {(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs).collect()}
    assert {(30, 0), (30, 1), (31, 0), (31, 1), (36, 0)} <= rows and not {(i, 0) for i in range(4)} & rows
    cleaned = line_dedup.remove_repeated_lines(docs)
    assert cleaned.columns == docs.columns and 30 not in {r.doc_id for r in cleaned.collect()}


def test_repeated_lines_equal_all_pairs(spark):
    """Every line with an earlier line of similar words is found, and no other; lines are made up."""
    rng = random.Random(3)
    words = [f"W{i}" if i % 3 else f"é{i}" for i in range(60)]
    known = [rng.choices(words, k=rng.choice([1, 3, 5, 6, 10, 20])) for _ in range(60)]

    def line():
        own = list(rng.choice(known))
        if rng.random() < 0.6:
            own[rng.randrange(len(own))] = rng.choice(words)
        return rng.choice([" ", "  ", "\t"]).join(own[:2] * 20 if rng.random() < 0.1 else own)

    rows = [(i or None, "\n".join(line() for _ in range(rng.randrange(6)))) for i in range(120)]
    rows += [(200, None), (201, ""), rows[5], (202, "a a a a a\na a a a a a\na a a a")]
    lines = [((doc_id is not None, doc_id or 0, i), set(line.lower().split())) for doc_id, text in set(rows)
             for i, line in enumerate((text or "").split("\n")) if len(line.split()) >= 5]
    expected = {(place[1] or None, place[2]) for place, own in lines
                if any(other < place and 5 * len(own & them) >= 4 * len(own | them) for other, them in lines)}
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.line) for r in found} == expected and (202, 1) in expected and len(found) == len(expected)


def test_long_lines_with_little_in_common_are_not_compared(spark, monkeypatch):
    """Lines that share a few rare words only leave before their texts are read again; lines are made up."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    lines = [" ".join(rng.sample(vocabulary, 150)) for _ in range(60)]
    compared, verified = [], line_dedup._verified
    monkeypatch.setattr(line_dedup, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    rows = list(enumerate([*lines, lines[0] + " once more"]))
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(60, 0)]
    assert sum(compared) <= 5


def test_prefix_words_take_four_bytes(spark):
    """Every step after the ordering of words moves them, so they are kept short; the words are made up."""
    lines = spark.createDataFrame([(i, i, 0, f"w{i} a b c d") for i in range(20)], "doc_id bigint, row bigint, line int, content string")
    sets = line_dedup._line_sets(lines.select("doc_id", "row", "line", line_dedup._words().alias("words")), 0.8, [])
    assert sets.schema["prefix"].dataType.elementType.simpleString() == "int"
    own = [r.prefix for r in sets.select("prefix").collect()]
    assert len({words[0] for words in own}) == 20 and len({words[1] for words in own}) == 1


def test_line_filter_passes_few_other_lines(spark):
    """Lines that no pair names are left out before their words are shuffled."""
    own, other = (spark.range(start, start + 5000).select(F.xxhash64("id").alias("spot")) for start in (0, 10**6))
    bits = line_dedup._slot_bits(5000)
    table = line_dedup._filter_table(own, "spot", bits).scalar()
    passed = [rows.where(line_dedup._may_contain(table, F.col("spot"), bits)).count() for rows in (own, other)]
    assert passed[0] == 5000 and passed[1] < 500


def test_untrusted_text_is_left_out(docs, spark):
    junk = spark.createDataFrame([(500, "zzz qqq xxx wxwx " * 20, "aa", "s", 0, "", "")], SCHEMA)
    rows = quality.rate_quality(docs.union(junk), docs.where("doc_id < 30").select("doc_id")).collect()
    assert len(rows) == docs.count() + 1
    assert {r.doc_id: r.keep for r in rows}[500] is False and all(r.keep for r in rows if r.doc_id in range(3, 28))


def test_empty_tables(docs, spark):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    counts = suffix_tree.word_counts(none).checkpoint()
    model = toxicity.fit_toxicity(none, labels)
    for result in (simhash.groups(none), simhash.keep_one_per_group(none), decontaminate.remove_contaminated(none, items),
                   suffix_tree.score(none, suffix_tree.grow(none, counts), counts), mixture.mix_sources(none),
                   none.select(toxicity.toxicity("text", model)), line_dedup.remove_repeated_lines(none),
                   none.select(language.identify("text", language.fit_languages(none))),
                   quality.rate_quality(none, none), weighted_sampling.fingerprints(none)):
        assert result.count() == 0
