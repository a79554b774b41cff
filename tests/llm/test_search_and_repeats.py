"""Ranked search, repeating stretches and repeated text against plain Python, on rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sketchgrade.llm.ranking import best_documents
from sketchgrade.llm.repeated_text import remove_repeated_text
from sketchgrade.llm.repetition import collapse_runs
from sketchgrade.llm.suffix_sort import SuffixSorter

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def test_best_documents_match_scoring_all(spark):
    rng = random.Random(1)
    vocabulary = ["Ba", "do", "ki2", "é", "É", "no", "x9", *[f"r{i}" for i in range(40)]]
    texts = [" ,".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(300)]
    texts += [texts[0], None, "", "?!", "do " * 5000]
    documents = [*enumerate(texts), (7, texts[7]), (None, texts[3])]
    items = [(1, "ba do do ki2"), (2, "É no-r1 r2 r3 r4"), (3, None), (4, "nowhere"), (5, " ".join(vocabulary)), (1, "ba do do ki2")]
    found = best_documents(
        spark.createDataFrame([(i, t, 0, 0) for i, t in documents], "doc_id bigint, text string, score int, query int").repartition(5),
        spark.createDataFrame(items, "item_id int, text string"), k=7)

    counts = [(i, Counter(terms(t))) for i, t in documents]
    number, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    want = []
    for item, text in dict(items).items():
        scored = []
        for doc, own in counts:
            length = 75 + 25 * sum(own.values()) * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 12 * length)) for t in terms(text) if t in own)
            if score:
                scored.append((-score, doc is not None, doc))
        want += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:7], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def plain_runs(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(shortest, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((*place, period) for place, period in found.items())


def test_runs_match_comparing_all_periods(spark):
    rng = random.Random(2)
    texts = [None, "", "a " * 3000, "A a " * 6, "x " * 11]
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([1, 2, 4, 50]))}" for _ in range(rng.randint(1, 250))]
        for _ in range(3):
            at, size = rng.randrange(len(words)), rng.randint(1, 50)
            words[at:at] = words[at : at + size] * rng.randint(1, 5)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    rows = [(i, t, "r") for i, t in enumerate(texts)] + [(5, texts[5], "r")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id bigint, text string, row string").repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("memory", [7, 100, 1 << 20])
def test_suffixes_are_sorted_in_any_memory(memory):
    rng = random.Random(memory)
    for _ in range(60):
        text = bytes(97 + rng.randrange(rng.choice([1, 2, 20])) for _ in range(rng.randint(1, 150)))
        text += text[: rng.randint(0, 60)]
        wanted = sorted(rng.sample(range(len(text)), rng.randint(1, len(text))))
        with SuffixSorter(np.frombuffer(text, np.uint8), 30, memory) as sorter:
            order, common = sorter.sort(np.array(wanted))
        assert order.tolist() == sorted(wanted, key=lambda i: text[i:])
        for a, b, shared in zip(order, order[1:], common[1:]):
            assert text[a : a + shared] == text[b : b + shared]
            assert shared == 30 or text[a + shared : a + shared + 1] != text[b + shared : b + shared + 1]


@pytest.mark.parametrize("length", [5, 100])
def test_repeated_text_goes_everywhere(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 300))) for _ in range(20)]
    texts += ["a" * 900, "ab" * 400, None, "", texts[0], texts[1][:150] + "x" + texts[1][150:], texts[2] + texts[3]]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(4, texts[4], 1)]
    data = [(t or "").encode() for _, t, _ in rows]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    want = []
    for (doc, _, _), text in zip(rows, data):
        gone = {j for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for j in range(i, i + length)}
        want.append((doc, len(text), len(gone), bytes(b for i, b in enumerate(text) if i not in gone)))
    found = remove_repeated_text(spark.createDataFrame(rows, "doc_id bigint, text string, name int").repartition(4), length)
    assert sorted((r.doc_id, r.n_bytes, sum(s.stop - s.start for s in r.removed), bytes(r.kept)) for r in found.collect()) == sorted(want)


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    for result in (best_documents(documents, items), best_documents(documents, items.where("false")),
                   collapse_runs(documents), remove_repeated_text(documents)):
        assert result.count() == 0
