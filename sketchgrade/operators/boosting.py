"""Boosted classification trees for two or more classes (SAMME).

The multi-class AdaBoost algorithm SAMME (Zhu, Zou, Rosset and Hastie, 2009)
over decision trees.  Training work is first reduced to patterns: one row per
distinct combination of feature codes and labels, with its count.  Trees of
all items grow together, a level at a time: one aggregation over the patterns
sums their weights by node, feature, value and class, and the splits follow
from these sums.  So a fit takes a few dozen small jobs, however many items
there are, and reads patterns rather than rows.

A feature is text with named levels, or a number.  Text outside its levels
and null share one code; a missing number counts as 0.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions that run on executors travel whole, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Vote given to a tree that classifies every weighted training row correctly.
PERFECT_TREE_ERROR = 1e-10
# Depths to choose from, and the rows that judge them: one of so many parts.
DEPTHS = (3, 5, 8)
FOLDS = 5
# A number is told apart by so many quantiles of the training rows.
CUTS = 31
# Training rows that a node stands for at least, by weight.
LEAST_WEIGHT = 10
# Patterns that a task reads, about.
PATTERNS = 20_000


@dataclass
class Encoder:
    """Turns features into small codes; ``levels`` or ``cuts`` has a list for each feature."""

    features: list[str]
    levels: list[list[str]] | None = None
    cuts: list[list[float]] | None = None

    @property
    def bins(self) -> int:
        return max([len(x) for x in self.levels or self.cuts], default=0) + 1

    def codes(self) -> Column:
        """One value with the codes of all features."""
        levels, cuts = self.levels, self.cuts

        def encode(*columns: pa.Array) -> pa.Array:
            if levels:
                codes = [pc.fill_null(pc.index_in(c, value_set=pa.array(v, pa.string())), -1).to_numpy(zero_copy_only=False) + 1
                         for c, v in zip(columns, levels)]
            else:
                codes = [np.searchsorted(v, np.nan_to_num(pc.fill_null(c, 0.0).to_numpy(zero_copy_only=False))) for c, v in zip(columns, cuts)]
            data = np.stack(codes, axis=1).astype("<u2")
            ends = np.arange(len(data) + 1, dtype=np.int32) * 2 * data.shape[1]
            return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())])

        kind = "string" if levels else "double"
        return F.arrow_udf(encode, "binary")(*[F.col(f"`{f}`").cast(kind) for f in self.features])


def _matrix(codes: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), "<u2").reshape(-1, width).astype(np.int64)


@dataclass
class Tree:
    """A node either splits (``feature``, the codes that go ``left``, the first of two nodes ``below``) or decides."""

    feature: list[int] = field(default_factory=lambda: [-1])
    left: list[list[int]] = field(default_factory=lambda: [[]])
    below: list[int] = field(default_factory=lambda: [0])
    depth: list[int] = field(default_factory=lambda: [0])
    weights: list[list[float]] = field(default_factory=lambda: [[]])
    rows: list[int] = field(default_factory=lambda: [0])
    least: float = 0.0

    def nodes(self, codes: np.ndarray, deepest: int = 99) -> np.ndarray:
        """The last node, not below ``deepest``, that each row of codes reaches."""
        feature, below = np.array(self.feature), np.array(self.below)
        splits = (feature >= 0) & (np.array(self.depth) < deepest)
        goes_left = np.zeros((len(feature), int(codes.max(initial=0)) + 1), bool)
        for node, values in enumerate(self.left):
            goes_left[node, [v for v in values if v < goes_left.shape[1]]] = True
        node = np.zeros(len(codes), np.int64)
        while len(at := np.flatnonzero(splits[node])):
            own = node[at]
            node[at] = below[own] + ~goes_left[own, codes[at, feature[own]]]
        return node

    def classes(self) -> np.ndarray:
        return np.array([int(np.argmax(w)) if len(w) else 0 for w in self.weights])

    def leaves(self) -> list[int]:
        return [i for i, f in enumerate(self.feature) if f < 0]

    def add(self, node: int, feature: int, left: np.ndarray, sums: np.ndarray, rows: np.ndarray) -> None:
        """Split a node; ``sums`` and ``rows``: weight by class and number of training rows on both sides."""
        self.feature[node], self.left[node], self.below[node] = feature, np.flatnonzero(left).tolist(), len(self.feature)
        for side in range(2):
            self.feature.append(-1)
            self.left.append([])
            self.below.append(0)
            self.depth.append(self.depth[node] + 1)
            self.weights.append(sums[side].tolist())
            self.rows.append(int(rows[side]))


@dataclass
class BoostedTreesModel:
    """Trees with their votes for one item."""

    classes: list[str]
    encoder: Encoder
    trees: list[tuple[Tree, float]] = field(default_factory=list)
    train_errors: list[float] = field(default_factory=list)

    def decide(self, codes: np.ndarray) -> np.ndarray:
        """Index of the class with most votes."""
        votes = np.zeros((len(codes), len(self.classes)))
        for tree, vote in self.trees:
            votes[np.arange(len(codes)), tree.classes()[tree.nodes(codes)]] += vote
        return votes.argmax(axis=1)

    def transform(self, df: DataFrame, out_col: str = "predicted") -> DataFrame:
        """Add ``out_col`` with the predicted class text (never null)."""
        return predict_items(df, {out_col: self}, "")

    def summary(self) -> list[dict]:
        return [{"tree": i, "alpha": vote, "train_error": error, "depth": max(tree.depth), "num_nodes": len(tree.feature)}
                for i, ((tree, vote), error) in enumerate(zip(self.trees, self.train_errors))]

    def rules(self) -> list[dict]:
        """What each tree decides where: ``round, rule, conditions, verdict, vote, n_train`` per leaf.

        A condition names a feature with the ``values`` it may have, or the
        bounds ``above`` and ``up_to`` of a number, and says whether a
        ``missing`` value passes (for text also one outside all levels).
        """
        return [{"round": t + 1, "rule": r + 1, "conditions": self._conditions(allowed), "verdict": self.classes[tree.classes()[leaf]],
                 "vote": float(vote), "n_train": tree.rows[leaf]}
                for t, (tree, vote) in enumerate(self.trees) for r, (leaf, allowed) in enumerate(_paths(tree, self.encoder.bins))]

    def _conditions(self, allowed: dict[int, np.ndarray]) -> list[dict]:
        out = []
        for feature, codes in sorted(allowed.items()):
            condition = {"feature": self.encoder.features[feature], "values": None, "above": None, "up_to": None}
            if self.encoder.levels:
                levels = self.encoder.levels[feature]
                condition |= {"values": [levels[c - 1] for c in codes if 0 < c <= len(levels)], "missing": bool(0 in codes)}
            else:
                cuts = self.encoder.cuts[feature]
                condition |= {"above": cuts[codes[0] - 1] if codes[0] else None, "up_to": cuts[codes[-1]] if codes[-1] < len(cuts) else None,
                              "missing": bool(np.searchsorted(cuts, 0.0) in codes)}
            out.append(condition)
        return out


def _paths(tree: Tree, bins: int) -> Iterator[tuple[int, dict[int, np.ndarray]]]:
    """Each leaf with the codes that lead there, for the features its path tests."""
    reached = [(0, {})]
    while reached:
        node, allowed = reached.pop()
        feature = tree.feature[node]
        if feature < 0:
            yield node, allowed
            continue
        codes = allowed.get(feature, np.arange(bins))
        left = np.isin(codes, tree.left[node])
        reached += [(tree.below[node] + 1, allowed | {feature: codes[~left]}), (tree.below[node], allowed | {feature: codes[left]})]


def _best_split(sums: np.ndarray, ordered: bool, least: float) -> tuple[int, np.ndarray] | None:
    """Feature and left codes that tell the classes apart best; ``sums``: weight by feature, code and class.

    Codes of text are put in order of each class's share; codes without any
    weight go to the heavier side.
    """
    weight = sums.sum(axis=2)
    total = sums[0].sum(axis=0)

    def impurity(parts: np.ndarray) -> np.ndarray:
        whole = parts.sum(axis=-1, keepdims=True)
        share = np.divide(parts, whole, out=np.ones_like(parts), where=parts > 0)
        return -(parts * np.log(share)).sum(axis=-1)

    best = (1e-9 * max(total.sum(), 1e-300), None, None)
    for k in [None] if ordered else range(len(total) if len(total) > 2 else 1):
        order = np.tile(np.arange(weight.shape[1]), (len(weight), 1))
        if k is not None:
            order = np.argsort(-np.divide(sums[:, :, k], weight, out=np.full(weight.shape, -1.0), where=weight > 0), axis=1, kind="stable")
        left = np.cumsum(np.take_along_axis(sums, order[:, :, None], 1), axis=1)
        right = total - left
        gain = impurity(total) - impurity(np.maximum(left, 0)) - impurity(np.maximum(right, 0))
        gain[(left.sum(axis=2) < least) | (right.sum(axis=2) < least)] = 0
        feature, cut = np.unravel_index(np.argmax(np.round(gain, 9)), gain.shape)
        if gain[feature, cut] > best[0]:
            best = (gain[feature, cut], feature, order[feature, : cut + 1])
    _, feature, codes = best
    if feature is None:
        return None
    goes = np.isin(np.arange(weight.shape[1]), codes)
    if not ordered:
        goes[weight[feature] <= 0] = weight[feature][goes].sum() * 2 >= total.sum()
    return int(feature), goes


class _Patterns:
    """Distinct rows of codes and labels with their counts, as a table that every level reads."""

    def __init__(self, rows: DataFrame, encoder: Encoder, labels: list[str], classes: list[str]) -> None:
        self.encoder, self.classes = encoder, len(classes)
        known = F.array(*map(F.lit, classes))
        index = F.array(*[F.coalesce(F.array_position(known, F.col(c)).cast("int") - 1, F.lit(-1)) for c in labels])
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(FOLDS)) == 0
        self.table = (rows.select(encoder.codes().alias("codes"), index.alias("labels"), part.alias("judges"))
                      .groupBy("codes", "labels", "judges").agg(F.count("*").alias("n")).persist())
        self.parts = 1 + self.table.count() // PATTERNS

    def _gathered(self, read, schema: str, keys: list[str]) -> np.ndarray:
        """Sum what ``read`` yields for blocks of patterns."""
        width = len(self.encoder.features)

        def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = np.array(batch.column(1).flatten()).reshape(batch.num_rows, -1)
                judges, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
                yield from read(_matrix(batch.column(0), width), labels, judges, n.astype(float))

        rows = self.table.coalesce(self.parts).mapInArrow(tasks, schema)
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys]).toPandas().to_numpy()

    def grow(self, past: list[list[tuple[Tree, float]]], depths: list[int], fitted_only: bool) -> list[Tree]:
        """One more tree per label, of its depth, fitted to rows weighted by what the ``past`` trees got wrong."""
        width, bins, k = len(self.encoder.features), self.encoder.bins, self.classes
        trees, open_nodes = [Tree() for _ in past], [[0] * (depth > 0) for depth in depths]
        for level in range(max(depths)):
            def read(codes: np.ndarray, labels: np.ndarray, judges: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
                for i, (tree, before, nodes) in enumerate(zip(trees, past, open_nodes)):
                    node = tree.nodes(codes)
                    at = np.flatnonzero((labels[:, i] >= 0) & np.isin(node, nodes) & ~(judges & fitted_only))
                    weight = n[at].copy()
                    for old, vote in before:
                        wrong = old.classes()[old.nodes(codes[at])] != labels[at, i]
                        weight *= np.exp(vote * wrong)
                    cell = (node[at, None] * width + np.arange(width)) * bins + codes[at]
                    cell, place = np.unique((cell * k + labels[at, i][:, None]).ravel(), return_inverse=True)
                    sums = [np.bincount(place, np.repeat(x, width), len(cell)) for x in (weight, n[at])]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), i)), pa.array(cell), *(pa.array(x, pa.float64()) for x in sums)],
                                                     ["item", "cell", "weight", "n"])

            found = self._gathered(read, "item bigint, cell bigint, weight double, n double", ["item", "cell"])
            for i, tree in enumerate(trees):
                own = found[found[:, 0] == i]
                nodes, open_nodes[i] = open_nodes[i], []
                size = width * bins * k
                for node in nodes:
                    mine = own[own[:, 1] // size == node]
                    sums = np.zeros((2, size))
                    sums[:, (mine[:, 1] % size).astype(int)] = mine[:, 2:].T
                    weights, rows = sums.reshape(2, width, bins, k)
                    if node == 0:
                        tree.weights[0], tree.rows[0] = weights[0].sum(axis=0).tolist(), int(rows[0].sum())
                        # weights count as if they summed to the number of rows
                        tree.least = LEAST_WEIGHT * float(weights[0].sum()) / max(rows[0].sum(), 1)
                    split = _best_split(weights, self.encoder.levels is None, tree.least)
                    if split:
                        feature, left = split
                        sides = np.stack([left, ~left])
                        tree.add(node, feature, left, np.einsum("sb,bk->sk", sides, weights[feature]), sides @ rows[feature].sum(axis=1))
                        open_nodes[i] += [tree.below[node], tree.below[node] + 1] * (level + 1 < depths[i])
            if not any(open_nodes):
                break
        return trees

    def depths(self, groups: list) -> list[int]:
        """Per label, the depth of single trees, fitted without a part of the rows, that misjudges the fewest labels of that part.

        Labels of one of ``groups`` share a depth.
        """
        trees = self.grow([[] for _ in groups], [max(DEPTHS)] * len(groups), True)
        cells = [(i, d) for i in range(len(groups)) for d in DEPTHS]

        def read(codes: np.ndarray, labels: np.ndarray, judges: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            missed = [(n * judges)[(labels[:, i] >= 0) & (trees[i].classes()[trees[i].nodes(codes, d)] != labels[:, i])].sum() for i, d in cells]
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in zip(*cells)), pa.array(missed, pa.float64())], ["item", "depth", "missed"])

        errors = {group: dict.fromkeys(DEPTHS, 0.0) for group in groups}
        for item, depth, missed in self._gathered(read, "item bigint, depth bigint, missed double", ["item", "depth"]):
            errors[groups[int(item)]][int(depth)] += missed
        return [min(DEPTHS, key=lambda d: (errors[group][d], d)) for group in groups]


def _boosted(patterns: _Patterns, classes: list[str], trials: int, depths: list[int]) -> list[BoostedTreesModel]:
    k = len(classes)
    models = [BoostedTreesModel(classes, patterns.encoder) for _ in depths]
    growing = list(range(len(depths)))
    for _ in range(trials):
        trees = patterns.grow([m.trees for m in models], [d if i in growing else 0 for i, d in enumerate(depths)], False)
        for i in list(growing):
            tree, model = trees[i], models[i]
            leaves = np.array([tree.weights[leaf] for leaf in tree.leaves()])
            total = leaves.sum()
            error = 1 - leaves.max(axis=1).sum() / total if total else 1.0
            if error < 1e-12:
                vote = math.log((1 - PERFECT_TREE_ERROR) / PERFECT_TREE_ERROR) + math.log(max(k - 1, 1))
                growing.remove(i)
            elif error >= 1 - 1 / k:
                growing.remove(i)
                if model.trees or not total:
                    continue
                vote = 1.0
            else:
                vote = math.log((1 - error) / error) + math.log(k - 1)
            model.trees.append((tree, vote))
            model.train_errors.append(float(max(error, 0)))
        if not growing:
            break
    return models


def fit_encoder(train: DataFrame, features: Sequence[str], categorical: bool = True,
                levels: dict[str, list[str]] | None = None) -> Encoder:
    """Codes for ``features``, read from the training rows where ``levels`` does not name them.

    Without ``levels`` every value in ``train`` is a level, which suits clean
    columns of few values only.
    """
    if levels:
        return Encoder(list(features), levels=[list(levels[f]) for f in features])
    if categorical:
        found = train.agg(*[F.sort_array(F.collect_set(F.col(f"`{f}`").cast("string"))) for f in features]).first()
        return Encoder(list(features), levels=[list(v) for v in found])
    shares = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
    found = train.agg(*[F.percentile_approx(F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(0.0)), shares, 10_000) for f in features]).first()
    return Encoder(list(features), cuts=[sorted(set(v or [])) for v in found])


def fit_items(train: DataFrame, labels: dict[str, str], features: Sequence[str], classes: Sequence[str],
              trials: int = 3, levels: dict[str, list[str]] | None = None, groups: dict[str, object] | None = None) -> dict[str, BoostedTreesModel]:
    """One model per item of ``labels`` (item to label column), over the same features.

    Items of one of ``groups`` (all, if not given) share the tree depth that
    does best on a part of their training rows.

    Features are numbers unless ``levels`` names their categories.  Rows
    without a label of ``classes`` are left out; an item without any has no
    trees and always gets the first class.
    """
    encoder = fit_encoder(train, features, levels is not None, levels)
    patterns = _Patterns(train, encoder, list(labels.values()), list(classes))
    models = _boosted(patterns, list(classes), trials, patterns.depths([groups[item] if groups else 0 for item in labels]))
    patterns.table.unpersist()
    return dict(zip(labels, models))


class BoostedTrees:
    """Estimator for one label: ``BoostedTrees(features, label, classes).fit(train_df)``."""

    def __init__(self, features: Sequence[str], label: str, classes: Sequence[str], trials: int = 3,
                 categorical: bool = True, max_depth: int = 5):
        self.features, self.label, self.classes = list(features), label, list(classes)
        self.trials, self.categorical, self.max_depth = trials, categorical, max_depth

    def fit(self, train: DataFrame) -> BoostedTreesModel:
        patterns = _Patterns(train, fit_encoder(train, self.features, self.categorical), [self.label], self.classes)
        model = _boosted(patterns, self.classes, self.trials, [self.max_depth])[0]
        patterns.table.unpersist()
        return model


def predict_items(df: DataFrame, models: dict[str, BoostedTreesModel], prefix: str = "model_") -> DataFrame:
    """Add each item's prediction as ``<prefix><item>``, in one pass over the rows."""
    encoder = next(iter(models.values())).encoder
    members = list(models.values())
    names = [f"{prefix}{item}" for item in models]

    def judge(codes: pa.Array) -> pa.Array:
        rows = _matrix(codes, len(encoder.features))
        return pa.StructArray.from_arrays(
            [pa.array(np.array(m.classes, object)[m.decide(rows)], pa.string()) for m in members], [f"i{i}" for i in range(len(members))])

    verdicts = F.arrow_udf(judge, f"struct<{', '.join(f'i{i}: string' for i in range(len(members)))}>")
    judged = df.withColumn("__verdicts", verdicts(encoder.codes()))
    return judged.select(*[F.col(f"`{c}`") for c in df.columns], *[F.col(f"__verdicts.i{i}").alias(n) for i, n in enumerate(names)])


def rules_met(features: Sequence[str], rules: list[list[dict]]) -> Column:
    """Positions of the rules that a row meets, as a struct of one array per list of ``rules``.

    Rules have ``conditions`` as in :meth:`BoostedTreesModel.rules`.  They are
    held against blocks of rows, as there may be hundreds for every item.
    """
    texts = {c["feature"] for own in rules for rule in own for c in rule["conditions"] if c["values"] is not None}

    def judge(*columns: pa.Array) -> pa.Array:
        given, size, passed = dict(zip(features, columns)), len(columns[0]), {}

        def passes(feature: str, values: list[str] | None, above: float | None, up_to: float | None, missing: bool) -> np.ndarray:
            column = given[feature]
            if values is not None:
                good = pc.is_in(column, value_set=pa.array(values, pa.string())).to_numpy(zero_copy_only=False)
            else:
                # a value that is not a number is above all others
                number = np.nan_to_num(pc.fill_null(column, 0.0).to_numpy(zero_copy_only=False), nan=np.inf, posinf=np.inf, neginf=-np.inf)
                good = (number > (-np.inf if above is None else above)) | (above is None)
                good &= (number <= (np.inf if up_to is None else up_to))
            return np.where(column.is_null().to_numpy(zero_copy_only=False), missing, good)

        lists = []
        for own in rules:
            rows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
            for place, rule in enumerate(own):
                met = np.ones(size, bool)
                for condition in rule["conditions"]:
                    key = repr(condition)
                    if key not in passed:
                        passed[key] = passes(**condition)
                    met &= passed[key]
                rows.append(np.flatnonzero(met))
                places.append(np.full(len(rows[-1]), place, np.int32))
            row = np.concatenate(rows)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=size))]).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(places)[np.argsort(row, kind="stable")])))
        return pa.StructArray.from_arrays(lists, [f"i{i}" for i in range(len(rules))])

    columns = [F.col(f"`{f}`").cast("string") if f in texts else F.expr(f"try_cast(`{f}` as double)") for f in features]
    return F.arrow_udf(judge, f"struct<{', '.join(f'i{i}: array<int>' for i in range(len(rules)))}>")(*columns)


def save_models(spark: SparkSession, models: dict[str, BoostedTreesModel], path: str) -> None:
    """Store models that share an encoder in the new folder ``path``, one row per item."""
    rows = [(item, json.dumps({"classes": m.classes, "encoder": asdict(m.encoder), "errors": m.train_errors,
                               "trees": [[asdict(tree), vote] for tree, vote in m.trees]})) for item, m in models.items()]
    spark.createDataFrame(rows, "item string, model string").coalesce(1).write.parquet(path)


def load_models(spark: SparkSession, path: str) -> dict[str, BoostedTreesModel]:
    """Models stored by :func:`save_models`."""
    models = {}
    for item, text in spark.read.parquet(path).collect():
        stored = json.loads(text)
        models[item] = BoostedTreesModel(stored["classes"], Encoder(**stored["encoder"]),
                                         [(Tree(**tree), vote) for tree, vote in stored["trees"]], stored["errors"])
    return models
