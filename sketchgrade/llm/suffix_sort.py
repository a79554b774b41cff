"""Sort the suffixes of texts that may be far larger than memory.

Suffixes are sorted by induction.  A suffix that is smaller than the one
before and the one after it (a low point) splits the text into short pieces.
Pieces are sorted and named, and the names form a text of at most half the
length, whose suffixes are sorted the same way.  Any other suffix is then a
tuple of its symbols up to the next low point and that point's rank.  Tuples
go through a priority queue that keeps sorted runs on disk, and the common
prefixes of neighbours are carried from level to level.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import count

import numpy as np


class TupleQueue:
    """Priority queue of integer tuples ``(group, key, item)``: blocks go in, and come out in order.

    More than ``memory`` tuples are sorted in runs that wait in ``folder``.
    """

    def __init__(self, memory: int, folder: str) -> None:
        self.memory, self.folder = memory, folder
        self.held: list[tuple[np.ndarray, ...]] = []
        self.size, self.runs = 0, []

    def push(self, group: np.ndarray, key: np.ndarray, item: np.ndarray) -> None:
        self.held.append((group, key, item))
        self.size += len(item)
        if self.size >= self.memory:
            self._store()

    def _sorted(self, parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
        columns = [np.concatenate(x) if len(x) > 1 else x[0] for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
        group, key, _ = columns
        width = int(key.max(initial=0)).bit_length()
        if width + int(group.max(initial=0)).bit_length() < 64:
            order = np.argsort(group << width | key)
        else:
            order = np.lexsort((key, group))
        return [np.take(column, order) for column in columns]

    def _store(self) -> None:
        with tempfile.NamedTemporaryFile(dir=self.folder, delete=False) as file:
            np.save(file, np.stack(self._sorted(self.held)))
        self.runs.append(np.load(file.name, mmap_mode="r"))
        self.held, self.size = [], 0

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        if not self.runs:
            yield tuple(self._sorted(self.held))
            return
        if self.held:
            self._store()
        step, at = max(1, self.memory // len(self.runs)), [0] * len(self.runs)
        while any(a < run.shape[1] for a, run in zip(at, self.runs)):
            parts = [np.array(run[:, a : a + step]) for a, run in zip(at, self.runs)]
            # all tuples up to the smallest last one read are known
            group, key = min((p[0, -1], p[1, -1]) for p, a, run in zip(parts, at, self.runs) if p.shape[1])
            known = [p[:, (p[0] < group) | ((p[0] == group) & (p[1] <= key))] for p in parts]
            at = [a + p.shape[1] for a, p in zip(at, known)]
            yield tuple(self._sorted(known))


class _Minima:
    """Smallest value of any range of an array."""

    def __init__(self, values: np.ndarray, sorter: SuffixSorter) -> None:
        self.rows = [values]
        while 2 << len(self.rows) - 1 <= len(values):
            last, half = self.rows[-1], 1 << len(self.rows) - 1
            row = sorter.array(len(last) - half, values.dtype)
            np.minimum(last[:-half], last[half:], out=row)
            self.rows.append(row)

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Of the values from ``first`` up to and with ``last``."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.zeros(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            some = level == k
            row = self.rows[k]
            out[some] = np.minimum(row[first[some]], row[last[some] - (1 << k) + 1])
        return out


class SuffixSorter:
    """Sorts suffixes of one text; common prefixes are counted up to ``cap`` bytes.

    ``memory`` is the number of tuples and array places held at once;
    anything longer lies in files of a temporary folder.
    """

    def __init__(self, text: np.ndarray, cap: int, memory: int = 1 << 24) -> None:
        self.folder = tempfile.TemporaryDirectory()
        self.names, self.memory, self.cap = count(), memory, cap
        self.text = self.array(len(text) + cap + 8, np.uint8)
        self.text[: len(text)] = text
        self.text[len(text) :] = 0
        self.size = len(text)

    def __enter__(self) -> SuffixSorter:
        return self

    def __exit__(self, *error) -> None:
        self.folder.cleanup()

    def array(self, size: int, kind: type | np.dtype) -> np.ndarray:
        if size <= self.memory:
            return np.empty(size, kind)
        return np.memmap(f"{self.folder.name}/{next(self.names)}", kind, "w+", shape=size)

    def blocks(self, size: int) -> Iterator[slice]:
        for at in range(0, size, self.memory):
            yield slice(at, min(size, at + self.memory))

    def sort(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places ``wanted`` in the order of their suffixes, and what each has in common with the one before."""
        return self._sort(self.text[: self.size], 8, None, wanted)

    def _low_points(self, symbols: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Places smaller than both neighbours; fills ``codes`` with symbols that also tell rising from falling places."""
        found, after, rises = [], -1, False
        for block in reversed(list(self.blocks(len(symbols)))):
            part = symbols[block].astype(np.int64)
            following = np.append(part[1:], after)
            change = np.flatnonzero(part != following)
            rising = np.zeros(len(part), bool)
            # equal symbols do as the last of them
            lengths = np.diff(change, prepend=-1)
            rising[: lengths.sum()] = np.repeat(part[change] < following[change], lengths)
            rising[lengths.sum() :] = rises
            codes[block] = 2 * part + rising + 2
            edge = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
            found.append(edge + block.start)
            if block.stop < len(symbols) and rises and not rising[-1]:
                found[-1] = np.append(found[-1], block.stop)
            after, rises = part[0], rising[0]
        return np.concatenate(found[::-1]) if found else np.zeros(0, np.int64)

    def _rank(self, codes: np.ndarray, bits: int, first: np.ndarray, last: np.ndarray,
              tail: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the code strings from ``first`` to ``last``, among equals by ``tail``; and their rank without it."""
        place, stem, tied = (self.array(len(first), kind) for kind in (np.int64, np.int64, bool))
        place[:] = stem[:] = 0
        active, offset, per = np.arange(len(first)), 0, 62 // bits
        while len(active):
            queue = TupleQueue(self.memory, self.folder.name)
            for block in self.blocks(len(active)):
                item = active[block]
                at = first[item] + offset
                left = last[item] - at + 1
                key = np.zeros(len(item), np.int64)
                for j in range(per):
                    key <<= bits
                    key += np.where(j < left, codes[np.minimum(at + j, len(codes) - 1)], 0)
                ended = left <= 0
                if ended.any():
                    key[ended] = tail[item[ended]]
                queue.push(place[item], key, item)
            tied[:] = False
            index, begins, starts, before = 0, 0, 0, (-1, -1, 0)
            for group, key, item in queue:
                if not len(item):
                    continue
                new_group = np.diff(group, prepend=before[0]) != 0
                new = new_group | (np.diff(key, prepend=before[1]) != 0)
                places = np.arange(index, index + len(item))
                groups = np.maximum.accumulate(np.where(new_group, places, begins))
                own = np.maximum.accumulate(np.where(new, places, starts))
                place[item] = group + own - groups
                same = np.flatnonzero(~new)
                tied[item[same]] = True
                tied[np.where(same > 0, item[same - 1], before[2])] = True
                index, begins, starts, before = index + len(item), groups[-1], own[-1], (group[-1], key[-1], item[-1])
            length = last[active] - first[active] + 1
            by_symbols = active[offset < length]
            stem[by_symbols] = place[by_symbols]
            offset += per
            active = active[tied[active] & (length > offset - per) & ((tail is not None) | (length > offset))]
        return place, stem

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal bytes from ``a`` and ``b`` on."""
        eight = np.ndarray(len(self.text) - 7, ">u8", self.text, strides=(1,))
        found, at = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(0, self.cap, 8):
            differ = eight[a[at] + step].astype(np.uint64) ^ eight[b[at] + step].astype(np.uint64)
            found[at] += sum((differ < np.uint64(1 << 8 * i)).astype(np.int64) for i in range(8))
            at = at[differ == 0]
            if not len(at):
                break
        return np.minimum(found, self.cap)

    def _sort(self, symbols: np.ndarray, bits: int, places: np.ndarray | None, wanted: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Order of the ``wanted`` (or all) suffixes; ``places``: where each symbol starts in the text."""
        size = len(symbols)
        codes = self.array(size + 1, np.int32 if bits < 29 else np.int64)
        low = self._low_points(symbols, codes[:-1])
        codes[-1] = 1
        ends = np.append(low, size)
        start = (lambda at: at) if places is None else (lambda at: places[at])
        minima = None
        ranks = np.zeros(len(ends), np.int64)
        if len(low):
            names, _ = self._rank(codes, bits + 2, low, ends[1:], None)
            order, common = self._sort(names, int(len(low)).bit_length(), start(low), None)
            ranks[order] = np.arange(1, len(order) + 1)
            minima = _Minima(common, self)
        wanted = np.arange(size) if wanted is None else wanted
        following = np.searchsorted(low, wanted, "right")
        rank, stem = self._rank(codes, bits + 2, wanted, ends[following], ranks[following])
        order, common = self.array(len(wanted), np.int64), self.array(len(wanted), np.int16)
        order[rank] = np.arange(len(wanted))
        for block in self.blocks(len(wanted)):
            b = order[block]
            a = np.append(order[max(0, block.start - 1)], b[:-1])
            x, y = start(wanted[a]), start(wanted[b])
            found = np.zeros(len(b), np.int64)
            # neighbours with equal symbols up to the next low point go on as these points do
            carried = (stem[a] == stem[b]) & (a != b)
            if minima and carried.any():
                found[carried] = start(ends[following[b[carried]]]) - y[carried]
                found[carried] += minima(ranks[following[a[carried]]], ranks[following[b[carried]]] - 1)
            direct = np.flatnonzero(~carried & (a != b))
            found[direct] = self._common(x[direct], y[direct])
            common[block] = np.minimum(found, self.cap)
        return wanted[order], common
