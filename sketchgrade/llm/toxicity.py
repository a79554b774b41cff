"""Toxicity scores from a factorization machine over hashed terms.

A text's features are its distinct words and their first four and five
bytes, which stand for inflected forms, hashed into ``BINS``.  The machine adds a weight per feature and, for every pair of
features, the product of their factor vectors, so a pair such as an insult
and a group mention can count for more than its parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchgrade.llm.words import WordHasher, mix, text_blocks

BINS = 1 << 18
#: Squared standard errors that the largest of many thousand differences reaches by chance.
CHANCE = 2 * np.log(BINS)
#: Regularisation of weights and of factors, and the factors' step size, to choose from.
SETTINGS = ((1e-4, 1e-2, 0.006), (3e-2, 3e-2, 0.02), (1e-1, 1e-1, 0.02))
SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())


class TermHasher:
    """Distinct features per text, as (text number, bin) sorted by text."""

    def __init__(self) -> None:
        self.hashers = [WordHasher(SEPARATORS, prefix) for prefix in (None, 4, 5)]

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for salt, hasher in enumerate(self.hashers):
            hashes, counts = hasher(texts)
            bins = mix(hashes + np.uint64(salt)) % np.uint64(BINS)
            found.append(np.repeat(np.arange(len(texts), dtype=np.uint64) << np.uint64(32), counts) | bins)
        pairs = np.unique(np.concatenate(found))
        return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)


class FactorizationMachine:
    """Second-order factorization machine for 0/1 labels, fitted by AdaGrad on log loss."""

    def __init__(self, factors: int = 4, seed: int = 7) -> None:
        self.bias = 0.0
        self.weights = np.zeros(BINS, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (BINS, factors)).astype(np.float32)
        self.known = np.ones(BINS, bool)

    def _sums(self, rows: np.ndarray, bins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Margins of ``n`` texts and the factor sums they come from."""
        vectors = self.vectors[bins]
        sums = np.stack([np.bincount(rows, column, n) for column in vectors.T], axis=1)
        own = np.bincount(rows, (vectors * vectors).sum(axis=1), n)
        linear = np.bincount(rows, self.weights[bins], n)
        return self.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - own), sums

    def score(self, rows: np.ndarray, bins: np.ndarray, n: int) -> np.ndarray:
        """Probability of label 1; unseen features count for nothing."""
        keep = self.known[bins]
        margin, _ = self._sums(rows[keep], bins[keep], n)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, share: float | None = None, epochs: int | None = None,
            batch: int = 64, rate: float = 0.03, ridge: float = 1e-4,
            decay: float = 1e-2, step: float = 0.006, least: int = 3) -> FactorizationMachine:
        """``texts``: the distinct bins of each text.

        Features of fewer than ``least`` texts are left out.  Weights start
        from how far a feature's shares under the two labels differ beyond
        chance; a feature that does not differ starts at 0 and can still
        count in pairs.  ``epochs``: by default 6, more for few texts.
        ``share``: that of label 1 where the model is used, if the sample's differs.
        """
        epochs = epochs or int(np.clip(40_000 // max(1, len(texts)), 6, 30))
        seen = [np.bincount(np.concatenate([t for t, y in zip(texts, labels) if y == label] + [np.zeros(0, np.int64)]),
                            minlength=BINS) for label in (0, 1)]
        sizes = [max(1, int((labels == label).sum())) for label in (0, 1)]
        self.known = seen[0] + seen[1] >= least
        ratio = np.log((seen[1] + 0.5) / (sizes[1] + 1)) - np.log((seen[0] + 0.5) / (sizes[0] + 1))
        both = (seen[0] + seen[1]) / sum(sizes)
        spread = both * (1 - both) * (1 / sizes[0] + 1 / sizes[1])
        gap = (seen[1] / sizes[1] - seen[0] / sizes[0]) ** 2
        # a word and its two prefixes share what they say
        certain = np.maximum(0, 1 - CHANCE * spread / np.maximum(gap, 1e-12))
        self.weights = np.where(self.known, ratio * certain / 3, 0).astype(np.float32)

        def odds(p: float) -> float:
            p = min(max(p, 1e-3), 1 - 1e-3)
            return float(np.log(p / (1 - p)))

        own = float(labels.mean()) if len(labels) else 0.5
        self.bias = odds(own)
        self.vectors[~self.known] = 0
        texts = [t[self.known[t]] for t in texts]
        seen_w, seen_v = np.full(BINS, 1e-2, np.float32), np.full(self.vectors.shape, 1e-2, np.float32)
        order = np.random.default_rng(1)
        for _ in range(epochs):
            for part in np.array_split(order.permutation(len(texts)), max(1, len(texts) // batch)):
                if not len(part):
                    continue
                bins = np.concatenate([texts[i] for i in part])
                rows = np.repeat(np.arange(len(part)), [len(texts[i]) for i in part])
                margin, sums = self._sums(rows, bins, len(part))
                error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]
                self.bias -= rate * 0.3 * float(error.mean())
                touched, at = np.unique(bins, return_inverse=True)
                pull = error[rows]
                slope = np.bincount(at, pull, len(touched)) / len(part) + ridge * self.weights[touched]
                seen_w[touched] += slope * slope
                self.weights[touched] -= rate * slope / np.sqrt(seen_w[touched])
                for f in range(self.vectors.shape[1]):
                    slope = (np.bincount(at, pull * (sums[rows, f] - self.vectors[bins, f]), len(touched)) / len(part)
                             + decay * self.vectors[touched, f])
                    seen_v[touched, f] += slope * slope
                    self.vectors[touched, f] -= step * slope / np.sqrt(seen_v[touched, f])
        self.bias += 0.0 if share is None else odds(share) - odds(own)
        return self


def choose_settings(texts: list[np.ndarray], labels: np.ndarray) -> tuple[float, float, float]:
    """The ridge, decay and step with the least log loss on a fifth of the texts, learnt from the others."""
    held = np.random.default_rng(3).permutation(len(texts)) % 5 == 0
    if not held.any() or held.all():
        return SETTINGS[0]
    own = [t for t, out in zip(texts, held) if out]
    rows, bins = np.repeat(np.arange(len(own)), [len(t) for t in own]), np.concatenate(own)
    losses = []
    for ridge, decay, step in SETTINGS:
        model = FactorizationMachine().fit([t for t, out in zip(texts, held) if not out], labels[~held],
                                           ridge=ridge, decay=decay, step=step)
        found = np.clip(model.score(rows, bins, len(own)), 1e-6, 1 - 1e-6)
        losses.append(-np.log(np.where(labels[held] == 1, found, 1 - found)).mean())
    return SETTINGS[int(np.argmin(losses))]


def _features(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        hasher, out = TermHasher(), []
        for _, block in text_blocks(texts):
            rows, bins = hasher(block)
            out.extend(np.split(bins.astype(np.int32), np.searchsorted(rows, np.arange(1, len(block)))))
        return pa.array(out, pa.list_(pa.int32()))

    return features(text)


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 4_000) -> FactorizationMachine:
    """Fit on up to ``sample`` documents of each label, those with the smallest hash of their id.

    ``labels`` has ``doc_id, toxic``; null labels are left out.  Only the
    features of the sampled texts reach the driver.  The bias is set for the
    share of toxic documents among all labels.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    draw = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = labels.where("toxic = 1").orderBy(*draw).limit(sample).union(
        labels.where("toxic = 0").orderBy(*draw).limit(sample))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(*draw, F.xxhash64("text")).limit(2 * sample)
            .select("toxic", _features(F.col("text")).alias("bins")).toPandas())
    share = labels.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    texts, toxic = [np.asarray(b, np.int64) for b in rows["bins"]], rows["toxic"].to_numpy(np.float64)
    ridge, decay, step = choose_settings(texts, toxic)
    return FactorizationMachine().fit(texts, toxic, share, ridge=ridge, decay=decay, step=step)


def toxicity(text: Column | str, model: FactorizationMachine) -> Column:
    """Probability that a whole text is toxic; null and empty texts get that of a text without words."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hasher, out = TermHasher(), [np.zeros(0)]
        for _, block in text_blocks(texts):
            out.append(model.score(*hasher(block), len(block)))
        return pa.array(np.concatenate(out))

    return score(text)
