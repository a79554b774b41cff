"""Remove every stretch of text that occurs more than once, byte by byte.

Texts are cut into regions that overlap by one byte less than the shortest
stretch to remove.  The smallest hash among the short strings in a stretch
names its region, so equal stretches lie in regions of the same name, wherever
they are.  Regions whose name occurs once cannot repeat; equal regions are
counted and then kept once.  The others meet by name, and their suffixes are
sorted (see :mod:`~sketchgrade.llm.suffix_sort`): a stretch repeats when it has
its whole length in common with a neighbour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrade.llm.suffix_sort import SuffixSorter
from sketchgrade.llm.tables import saved
from sketchgrade.llm.words import MULTIPLIER, mix, text_blocks

#: Regions are named by strings of so many bytes.
GRAM = 64
#: Texts are scanned in pieces of so many bytes.
PIECE = 1 << 20
#: Regions are sorted together until they have so many bytes; a name with more of them is sorted on disk.
SORTED = 3 << 20
SPANS = "array<struct<start: bigint, stop: bigint>>"


class _Regions:
    """Finds the regions of joined texts."""

    def __init__(self, length: int) -> None:
        self.length, self.gram = length, min(GRAM, length)
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        size = PIECE + length + 1
        self.powers, self.shifts = (np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64))])
                                    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)))

    def __call__(self, data: bytes, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Name, start, number of stretches and whether they may repeat among themselves, a piece at a time.

        ``ends``: where each text ends in ``data``.
        """
        codes, starts = np.frombuffer(data, np.uint8), np.append(0, ends[:-1])
        for at in range(0, len(codes) - self.length + 1, PIECE):
            part = codes[at : at + PIECE + self.length - 1]
            sums = np.append(np.uint64(0), np.cumsum(self.values[part] * self.powers[: len(part)]))
            hashes = mix((sums[self.gram :] - sums[: -self.gram]) * self.shifts[: len(part) - self.gram + 1])
            names = self._least(hashes)
            # cut where the name changes, and keep to stretches inside one text
            cuts = np.concatenate([[0, len(names)], np.flatnonzero(np.diff(names)) + 1, starts - at, ends - at - self.length + 1])
            cuts = np.unique(cuts[(cuts >= 0) & (cuts <= len(names))])
            first, size = cuts[:-1], np.diff(cuts)
            text = np.searchsorted(ends, first + at, "right")
            inside = first + at + self.length <= ends[np.minimum(text, len(ends) - 1)]
            first, size = first[inside], size[inside]
            windows = np.lib.stride_tricks.sliding_window_view(hashes, self.length - self.gram + 1)
            own = names[first]
            left = first + np.argmax(windows[first] == own[:, None], axis=1)
            last = first + size - 1
            right = last + windows.shape[1] - 1 - np.argmax(windows[last][:, ::-1] == own[:, None], axis=1)
            yield own.view(np.int64), first + at, size, left != right

    def _least(self, hashes: np.ndarray) -> np.ndarray:
        """Smallest hash of the strings in each stretch."""
        width = self.length - self.gram + 1
        rows = np.append(hashes, np.full(-len(hashes) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
        before = np.minimum.accumulate(rows, 1).ravel()
        after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        size = len(hashes) - width + 1
        return np.minimum(after[:size], before[width - 1 : width - 1 + size])


def _regions(documents: DataFrame, length: int) -> DataFrame:
    """``row, name, start, size, n`` of all regions; ``n`` is 2 if a region may repeat by itself."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions = _Regions(length)
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False)
            for first, block in text_blocks(batch.column(1), PIECE):
                ends = np.cumsum([len(t or b"") for t in block])
                for name, start, size, twice in regions(b"".join(t or b"" for t in block), ends):
                    text = np.searchsorted(ends, start, "right")
                    start = start - np.append(0, ends)[text]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (rows[first + text], name, start.astype(np.int64), size.astype(np.int64), 1 + twice.astype(np.int64))],
                        ["row", "name", "start", "size", "n"])

    return documents.select("row", "text").mapInArrow(find, "row bigint, name bigint, start bigint, size bigint, n bigint")


def _contents(documents: DataFrame, length: int) -> DataFrame:
    """The places of regions, and (with a null ``row``) their texts with the number of places.

    ``documents`` has ``regions`` to cut out of each ``text``.
    """
    names = ["row", "start", "content", "name", "n", "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(1), PIECE):
                rows, regions = (batch.column(i)[first : first + len(block)].to_pylist() for i in (0, 2))
                places, texts = [], {}
                for row, text, own in zip(rows, block, regions):
                    for region in own:
                        content = text[region["start"] : region["start"] + region["size"] + length - 1]
                        key = hashlib.blake2b(content, digest_size=16).digest()
                        places.append((row, region["start"], key))
                        texts.setdefault(key, [region["name"], 0, content])[1] += 1
                row, start, key = zip(*places)
                none = pa.nulls(len(places))
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(start), pa.array(key), none.cast(pa.int64()),
                                                  none.cast(pa.int64()), none.cast(pa.binary())], names)
                name, n, text = zip(*texts.values())
                none = pa.nulls(len(texts), pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, pa.array(list(texts)), pa.array(name), pa.array(n), pa.array(text, pa.binary())], names)

    return documents.select("row", "text", "regions").mapInArrow(
        cut, "row bigint, start bigint, content binary, name bigint, n bigint, text binary")


def _repeated(contents: list[tuple[bytes, int, bytes]], length: int) -> Iterator[tuple[bytes, list[dict]]]:
    """Parts of region texts whose every byte lies in a repeated stretch, given each region's key, count and text."""
    texts = [text for _, _, text in contents]
    sizes = np.array([len(t) - length + 1 for t in texts])
    starts = np.cumsum([0, *map(len, texts[:-1])])
    # only places where a whole stretch starts have to be sorted
    wanted = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    with SuffixSorter(np.frombuffer(b"".join(texts), np.uint8), length, SORTED) as sorter:
        order, common = sorter.sort(wanted)
        same = np.flatnonzero(common >= length)
        found = np.zeros(starts[-1] + len(texts[-1]), bool)
        found[order[same]] = found[order[same - 1]] = True
    for (key, n, text), start, size in zip(contents, starts.tolist(), sizes.tolist()):
        at = np.arange(size) if n > 1 else np.flatnonzero(found[start : start + size])
        if len(at):
            first = np.flatnonzero(np.diff(at, prepend=-length - 1) > length)
            last = np.append(first[1:], len(at)) - 1
            yield key, [{"start": a, "stop": b + length} for a, b in zip(at[first].tolist(), at[last].tolist())]


def _marks(contents: DataFrame, length: int) -> DataFrame:
    """``content, spans``: repeated parts of each region text."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def settle() -> pa.RecordBatch:
            keys, spans = [*zip(*_repeated(held, length))] or ((), ())
            held.clear()
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(spans, kind)], ["content", "spans"])

        for batch in batches:
            for name, *content in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SORTED and name != last:
                    yield settle()
                    size = 0
                held.append(tuple(content))
                size, last = size + len(content[-1]), name
        if held:
            yield settle()

    return contents.select("name", "content", "n", "text").repartition("name").sortWithinPartitions("name").mapInArrow(
        mark, f"content binary, spans {SPANS}")


def _without(documents: DataFrame) -> DataFrame:
    """Cut ``spans``, which may overlap, out of ``text``."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                text, merged, at, parts = text or b"", [], 0, []
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if merged and start <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], stop)
                    else:
                        merged.append({"start": start, "stop": stop})
                for span in merged:
                    parts.append(text[at : span["start"]])
                    at = span["stop"]
                kept.append(b"".join([*parts, text[at:]]))
                removed.append(merged)
            spans_type = batch.schema.field(2).type
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()], pa.int64()),
                 pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return documents.select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, removed {SPANS}, kept binary")


def remove_repeated_text(documents: DataFrame, length: int = 400) -> DataFrame:
    """Every text without the bytes that lie in a string of ``length`` bytes which also starts elsewhere.

    Returns ``doc_id, n_bytes, removed, kept``: the length of the text in
    UTF-8, the parts removed (``start``, ``stop``, in bytes) and the bytes
    left, which may break characters.  All copies go, also those within one
    text; strings are compared as they are in the input.  Repeated rows are
    copies of each other.  A null or empty text has no bytes and loses none.
    Other columns are ignored.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    regions = saved(_regions(texts, length))
    repeated = regions.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1")
    wanted = (regions.join(repeated.select("name"), "name", "left_semi").groupBy("row")
              .agg(F.collect_set(F.struct("start", "size", "name")).alias("regions")))
    contents = saved(_contents(texts.join(wanted, "row"), length))
    distinct = (contents.where("row is null").groupBy("content")
                .agg(F.first("name").alias("name"), F.sum("n").alias("n"), F.first("text").alias("text")))
    marks = saved(_marks(distinct, length))
    spans = (contents.where("row is not null").select("row", "start", "content").distinct().join(marks, "content")
             .select("row", F.transform("spans", lambda s: F.struct(
                 (s.start + F.col("start")).alias("start"), (s.stop + F.col("start")).alias("stop"))).alias("spans"))
             .groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    return _without(texts.join(spans, "row", "left"))
