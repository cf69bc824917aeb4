"""Whole batches of texts as byte arrays.

Operators that look at every word or line of a corpus work on the Arrow buffer
of a batch with numpy instead of looping over texts. A `Texts` block holds the
UTF-8 bytes of consecutive texts and their offsets. Blocks are cut to about a
megabyte, so the arrays derived from them stay small whatever the batch size;
a single text longer than that forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes in the given inclusive ranges."""
    mask = np.zeros(256, dtype=bool)
    for first, last in ranges:
        mask[first : last + 1] = True
    return mask


WHITE = byte_class((0x09, 0x0D), (0x20, 0x20))
NON_WHITE = ~WHITE
#: Digits, lower-case letters and every byte of a non-ASCII character.
LOWER_WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[0x41:0x5B] += 32


@dataclass
class Texts:
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` is text i."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one value per byte."""
        return totals(values, self.offsets)


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``, zero for empty ranges."""
    running = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut batches into blocks of about `limit` bytes of text; null counts as empty."""
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        texts = texts.cast(pa.large_string())
        size = len(texts)
        if not size:
            continue
        _, where, content = texts.buffers()
        offsets = np.frombuffer(where, np.int64, size + 1, texts.offset * 8)
        data = np.frombuffer(content, np.uint8) if content is not None else np.empty(0, np.uint8)
        first = 0
        while first < size:
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(size, max(last, first + 1))
            yield Texts(
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of marked bytes that stay within one text.

    Returns the runs' starts and ends, and bounds such that the runs of text i
    are ``bounds[i]:bounds[i + 1]``.
    """
    size = len(inside)
    if not size:
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    borders = offsets[(offsets > 0) & (offsets < size)]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    fresh[borders] = inside[borders]
    final = inside.copy()
    final[:-1] &= ~inside[1:]
    final[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(fresh)
    return starts, np.flatnonzero(final) + 1, np.searchsorted(starts, offsets)


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and bounds of the lines between newlines; an empty text is one empty line."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]), kind="stable")
    per_text = np.searchsorted(breaks, texts.offsets)
    bounds = per_text + np.arange(len(texts.offsets))
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[bounds[:-1]] = texts.offsets[:-1]
    return starts, ends, bounds


def code_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Give equal spans equal codes, exactly; also the array that codes index.

    Spans must be in order and must not overlap.
    """
    if not len(starts):
        return np.empty(0, np.int64), pa.array([], pa.large_binary())
    edges = np.empty(2 * len(starts), np.int64)
    edges[::2] = starts
    edges[1::2] = ends
    spans = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    return np.asarray(spans.indices)[::2].astype(np.int64), spans.dictionary


def code_numbers(values: np.ndarray) -> np.ndarray:
    """Small consecutive codes, equal for equal numbers."""
    return np.asarray(pa.array(values).dictionary_encode().indices).astype(np.int64)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For items ``bounds[i]:bounds[i + 1]`` of each i, the i of every item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class SpanHashes:
    """64-bit hashes of any span of a block in constant time each.

    ``sums`` are running sums of a random value per byte times a power of an
    odd base, modulo 2**64; a span's difference is brought back to power zero
    and scrambled.
    """

    _VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
    _BASE = 0xD1342543DE82EF95
    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        kind = type(self)
        if len(kind._powers) <= len(data):
            size = max(len(data) + 1, BLOCK_BYTES + 1)
            kind._powers = _geometric(self._BASE, size)
            kind._inverses = _geometric(pow(self._BASE, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._VALUES[data] * kind._powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * type(self)._inverses[starts])


def _geometric(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift rounds)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
