"""Words of whole texts as 64-bit hashes, a block of texts at a time.

A word is a run of bytes other than ASCII whitespace, with A-Z lower-cased.
Hashing works on numpy arrays over the joined bytes of many texts, so its
cost per word is a few array operations, and its memory is bounded by
``BLOCK`` however long a text is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
WHITESPACE = re.compile(rb"[\x20\x09-\x0D]")
MULTIPLIER = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that all bits depend on all."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    return values * np.uint64(MULTIPLIER)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the sequence (left, right); order matters."""
    return mix(left * np.uint64(0xA0761D6478BD642F) + right + np.uint64(1))


class WordHasher:
    """Hash the words of texts; make one per task.

    The hash of a word is a polynomial in the multiplier over random values
    of its bytes.  Prefix sums over a block give every word's polynomial at
    once; the inverse multiplier shifts it to the word's own start.
    """

    def __init__(self, separators: bytes = b" \t\n\v\f\r", prefix: int | None = None, fold_case: bool = True) -> None:
        """``separators``: bytes between words; ``prefix``: hash so many bytes of a word at most."""
        self.prefix = prefix
        lower = np.arange(256)
        lower[65:91] += 32 * fold_case
        self.values = mix(np.arange(1, 257, dtype=np.uint64))[lower]
        self.space = np.zeros(256, bool)
        self.space[list(separators)] = True
        self._grow(BLOCK + 4096)

    def _grow(self, size: int) -> None:
        inverse = pow(MULTIPLIER, -1, 1 << 64)
        for name, base in (("powers", MULTIPLIER), ("shifts", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def _block(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and start offsets of the words in ``data``."""
        codes = np.frombuffer(data, np.uint8)
        if len(codes) + 1 > len(self.powers):
            self._grow(len(codes) + 1)
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = ~self.space[codes]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[0::2], edges[1::2]
        if self.prefix:
            ends = np.minimum(ends, starts + self.prefix)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.values[codes] * self.powers[: len(codes)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.shifts[starts]), starts

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All word hashes in order, and the number of words of each text."""
        hashes, counts = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64)
        for first, last, data in _blocks(texts):
            found, starts = self._block(data)
            hashes.append(found)
            if last - first == 1:
                counts[first] += len(found)
            else:
                ends = np.cumsum([len(t or b"") + 1 for t in texts[first:last]])
                counts[first:last] = np.diff(np.searchsorted(starts, ends), prepend=0)
        return np.concatenate(hashes), counts


def _blocks(texts: list[bytes | None]) -> Iterator[tuple[int, int, bytes]]:
    """Joined texts of about BLOCK bytes; a longer text in pieces of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        length = len(text or b"") + 1
        if size and size + length > BLOCK:
            yield first, i, b" ".join(t or b"" for t in texts[first:i])
            first, size = i, 0
        if length > BLOCK:
            at = 0
            while at < length - 1:
                cut = WHITESPACE.search(text, at + BLOCK)
                end = cut.start() if cut else length - 1
                yield i, i + 1, text[at:end]
                at = end
            first = i + 1
        else:
            size += length
    if size:
        yield first, len(texts), b" ".join(t or b"" for t in texts[first:])


def text_blocks(texts: pa.Array, size: int = 4 * BLOCK) -> Iterator[tuple[int, list[bytes | None]]]:
    """Cut an Arrow column of texts into lists of about ``size`` bytes, with their offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    first, held = 0, 0
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    for i, length in enumerate(lengths.tolist()):
        held += length + 64
        if held >= size:
            yield first, texts[first : i + 1].cast(pa.binary()).to_pylist()
            first, held = i + 1, 0
    if first < len(texts):
        yield first, texts[first:].cast(pa.binary()).to_pylist()
