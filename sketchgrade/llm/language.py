"""Language identification by Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model over letters (other
characters count as one blank).  The n-grams of all languages lie in one
sorted array per order, with a column of probabilities per language; a text
gets the language of the lowest cross-entropy per character.  A text whose
entropy is far above what its language's own texts show is rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sketchgrade.llm.words import BLOCK, text_blocks

ORDER = 4
UNKNOWN = "und"
#: Every language is learnt from up to so many pieces of text, however many languages there are.
SHARES = 8
WORD_SIGN = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; number signs such as a half or a Roman numeral are none."""
    return any(sign[0].isalpha() for sign in WORD_SIGN.finditer(text))


class Characters:
    """Texts as arrays of folded 16-bit codes."""

    def __init__(self) -> None:
        self.fold = np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 32 for i in range(1 << 16)], np.uint64)

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all texts, each led by a blank, and each text's number of codes."""
        plain = [" " + (t or b"").decode("utf-8", "replace") for t in texts]
        codes = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), "<u4")
        return self.fold[codes & 0xFFFF], np.array([len(p) for p in plain], np.int64)


def ngrams(codes: np.ndarray, order: int) -> np.ndarray:
    """For every position, the packed codes of the ``order`` characters ending there."""
    keys = codes.copy()
    for back in range(1, order):
        keys[back:] |= codes[:-back] << np.uint64(16 * back)
        keys[:back] |= np.uint64(32 << 16 * back)
    return keys


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discount of every count: one each for 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (max(1, int((counts == i).sum())) for i in (1, 2, 3, 4))
    share = n1 / (n1 + 2 * n2)
    steps = np.array([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3])
    return np.clip(steps, 0.1, [0.1, 0.95, 1.9, 2.85])[np.minimum(counts, 3).astype(np.int64)]


class CharacterModels:
    """Interpolated Kneser-Ney models of several languages over shared sorted n-gram arrays."""

    def __init__(self, top: dict[str, tuple[np.ndarray, np.ndarray]], modified: bool = False) -> None:
        """``top``: sorted n-grams of ``ORDER`` characters and their counts, by language.

        ``modified``: discount n-grams seen once, twice and more often
        differently, as their numbers suggest; otherwise all by 0.75.
        """
        self.languages = sorted(top)
        width = len(self.languages)
        self.alphabet = len(np.unique(np.concatenate([k & np.uint64(0xFFFF) for k, _ in top.values()]))) + 1
        self.keys: list[np.ndarray] = []
        self.logs: list[np.ndarray] = []
        self.backoff: list[tuple[np.ndarray, np.ndarray]] = []
        counts = {}
        for order in range(ORDER, 0, -1):
            counts[order] = top
            mask = np.uint64((1 << 16 * (order - 1)) - 1)
            # a shorter n-gram counts the different characters seen before it
            top = {name: np.unique(keys & mask, return_counts=True) for name, (keys, _) in top.items()}
        for order in range(1, ORDER + 1):
            keys = np.unique(np.concatenate([k for k, _ in counts[order].values()]))
            contexts = np.unique(keys >> np.uint64(16))
            lower = self.probabilities(keys & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            values, left = np.zeros((len(keys), width)), np.ones((len(contexts), width))
            for column, name in enumerate(self.languages):
                seen, n = counts[order][name]
                at = np.searchsorted(contexts, seen >> np.uint64(16))
                total = np.bincount(at, n, len(contexts))
                taken = np.minimum(discounts(n) if modified else 0.75, n)
                left[:, column] = np.where(total > 0, np.bincount(at, taken, len(contexts)) / np.maximum(total, 1), 1)
                values[np.searchsorted(keys, seen), column] = (n - taken) / total[at]
            values += left[np.searchsorted(contexts, keys >> np.uint64(16))] * lower
            self.keys.append(keys)
            self.logs.append(np.log(values).astype(np.float32))
            self.backoff.append((contexts, np.log(left).astype(np.float32)))
        self.limits = np.full((2, width), np.inf)

    def log_probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each n-gram's last character, a column per language."""
        if not order:
            return np.full((len(keys), len(self.languages)), -np.log(self.alphabet), np.float32)
        table = self.keys[order - 1]
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        out = self.logs[order - 1][at]
        missing = np.flatnonzero(table[at] != keys)
        if len(missing):
            rest = keys[missing]
            contexts, left = self.backoff[order - 1]
            to = np.minimum(np.searchsorted(contexts, rest >> np.uint64(16)), len(contexts) - 1)
            known = (contexts[to] == rest >> np.uint64(16))[:, None]
            shorter = self.log_probabilities(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            out[missing] = shorter + np.where(known, left[to], 0)
        return out

    def probabilities(self, keys: np.ndarray, order: int) -> np.ndarray:
        return np.exp(self.log_probabilities(keys, order).astype(np.float64))

    def entropies(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Cross-entropy per character of each text (every text has a code) under each language."""
        sums = np.zeros((len(lengths), len(self.languages)))
        row = np.repeat(np.arange(len(lengths)), lengths)
        keys = ngrams(codes, ORDER)
        for at in range(0, len(keys), BLOCK):
            part = self.log_probabilities(keys[at : at + BLOCK])
            first = np.flatnonzero(np.diff(row[at : at + BLOCK], prepend=-1))
            sums[row[at : at + BLOCK][first]] += np.add.reduceat(part.astype(np.float64), first)
        return -sums / lengths[:, None]

    def calibrate(self, codes: np.ndarray, lengths: np.ndarray, languages: list[str]) -> None:
        """Set rejection limits from texts whose languages are known.

        A language's limit is the lowest mean entropy that another language's
        texts have under its model, or twice that of its own texts with no
        other language, so texts that mix known languages stay.  Short texts
        may exceed it by as much as the calibration texts exceed their mean at
        most, scaled to their length.
        """
        entropy = self.entropies(codes, lengths)
        means = {name: np.average(entropy[own], axis=0, weights=lengths[own]) for name in self.languages
                 if (own := np.array([x == name for x in languages], bool)).any()}
        for column, name in enumerate(self.languages):
            own = np.array([x == name for x in languages], bool)
            if own.any():
                mean = means[name][column]
                foreign = min([m[column] for other, m in means.items() if other != name], default=2 * mean)
                excess = (entropy[own, column] - mean) * np.sqrt(np.minimum(lengths[own], 400))
                self.limits[:, column] = max(foreign, 1.5 * mean), max(excess.max(), 1.0)


def untrained() -> CharacterModels:
    """A model that has seen blanks only: every text is ``und``, and none is rejected for its entropy."""
    return CharacterModels({UNKNOWN: (np.array([0x20002000200020], np.uint64), np.ones(1, np.int64))})


def fit_languages(documents: DataFrame, chars: int = 1_000_000) -> CharacterModels:
    """Learn from ``lang, text`` rows; ``chars``: characters per language to sample.

    Texts longer than a hundredth of ``chars`` are cut into pieces of that
    length, which are drawn on their own.  Pieces are sampled by a hash of
    their content, each distinct one once, at a rate that gives ``chars`` for
    each language; 20 million are shared by all languages if there are many.
    Beyond that rate, every language has the first piece of each of ``SHARES``
    parts of its hashes, so none is left out.  Null languages and texts are
    not learnt from.  Without any usable text the result is :func:`untrained`.
    """
    size = max(1, chars // 100)
    cut = F.when(F.char_length("text") <= size, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))
    pieces = (documents.where("lang is not null and text is not null").select("lang", F.explode(cut).alias("text"))
              .withColumn("draw", F.xxhash64("text")))
    sizes = (pieces.groupBy("lang", "draw").agg(F.max(F.char_length("text")).alias("n"))
             .groupBy("lang", F.pmod("draw", F.lit(SHARES)).alias("share")).agg(F.sum("n").alias("n"), F.min("draw").alias("first"))
             .groupBy("lang").agg(F.sum("n").alias("total"), F.collect_list("first").alias("always")))
    budget = F.least(F.lit(chars), F.lit(20_000_000) / F.count("*").over(Window.partitionBy(F.lit(0))))
    rates = sizes.select("lang", "always", (budget / F.greatest("total", F.lit(1))).alias("rate"))
    drawn = F.pmod("draw", F.lit(1_000_000)) / 1_000_000 < F.col("rate")
    rows = (pieces.join(F.broadcast(rates), "lang").where(drawn | F.array_contains("always", F.col("draw")))
            .groupBy("lang", "draw").agg(F.min("text").alias("text"))
            .select("lang", "text").toPandas().sort_values(["lang", "text"]))
    if rows.empty:
        return untrained()
    characters = Characters()
    texts, languages = [t.encode() for t in rows["text"]], rows["lang"].tolist()
    held = [i for i in range(len(texts)) if i % 4 == 3] or [0]
    learnt = sorted(set(range(len(texts))) - set(held)) or [0]
    by = {name: characters([texts[i] for i in learnt if languages[i] == name]
                           or [texts[i] for i in held if languages[i] == name])[0] for name in set(languages)}
    models = CharacterModels({name: np.unique(ngrams(codes, ORDER), return_counts=True) for name, codes in by.items()})
    models.calibrate(*characters([texts[i] for i in held]), [languages[i] for i in held])
    return models


def identify(text: Column | str, models: CharacterModels) -> Column:
    """Struct of ``language``, ``score`` (0 to 1), ``entropy`` and ``rejected``.

    A null text or one without a letter is ``und`` with score 0, and rejected.
    Every other text gets the nearest language; ``rejected`` says that it is
    still far from it.  The score is the language's posterior probability,
    with the evidence of at most 50 characters.
    """
    @F.arrow_udf("struct<language: string, score: double, entropy: double, rejected: boolean>")
    def languages(texts: pa.Array) -> pa.Array:
        characters = Characters()
        names, scores, entropies, rejected = [], [], [], []
        for _, block in text_blocks(texts, BLOCK):
            codes, lengths = characters(block)
            entropy = models.entropies(codes, lengths)
            best = entropy.argmin(axis=1)
            lowest = entropy[np.arange(len(best)), best]
            weight = np.minimum(lengths, 50)[:, None]
            score = 1 / np.exp(-(entropy - lowest[:, None]) * weight).sum(axis=1)
            limit, excess = models.limits[:, best]
            far = lowest > limit + excess / np.sqrt(lengths)
            letters = [bool(t) and has_letter(t.decode("utf-8", "replace")) for t in block]
            names += [models.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), letters)]
            scores += np.where(letters, score, 0.0).tolist()
            entropies += lowest.tolist()
            rejected += (far | ~np.array(letters, bool)).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(entropies, pa.float64()),
             pa.array(rejected, pa.bool_())], ["language", "score", "entropy", "rejected"])

    return languages(text)
