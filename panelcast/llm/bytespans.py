"""Vectorised views of many UTF-8 texts at once: word spans, word hashes and shingles.

Arrow hands a task its texts as one byte buffer with offsets.  The functions here work on
blocks of that buffer with numpy, so no Python code runs for a single word.  A block holds
whole texts and about ``BLOCK_BYTES`` bytes, or one text that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 500_000

#: Bytes that end a word: space and the control characters tab to carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: ASCII upper case to lower case; every other byte stays as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15


class Block(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a batch, and their bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block in order: byte spans [start, end) and the text each lies in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts.  A null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, at, raw = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    ends = np.frombuffer(at, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield Block(first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def words(block: Block, gaps: np.ndarray = BLANKS) -> Words:
    """Maximal runs of bytes outside ``gaps``, never across two texts."""
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    inside = ~gaps[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1)


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20_240_229).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64; kept for the next block."""
    have = _POWERS.get(base)
    if have is None or len(have) < count:
        steps = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if count <= 4 * BLOCK_BYTES:
            _POWERS[base] = have
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits; one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes, from which ``span_hashes`` takes any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes give equal hashes anywhere."""
    inverse = _powers(pow(_BASE, -1, 2**64), len(sums))
    return mix((sums[end] - sums[start]) * inverse[start])


def word_hashes(block: Block, found: Words, fold: np.ndarray = LOWER) -> np.ndarray:
    """Hashes of the words' bytes after the byte map ``fold``."""
    return span_hashes(prefix_sums(fold[block.data]), found.start, found.end)


def chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` values in a row, one for each place where so many are left."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = (out + hashes[k : k + count]) * np.uint64(0xC2B2AE3D27D4EB4F)
        out ^= out >> np.uint64(31)
    return mix(out)


def shingles(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their texts; a shorter text is one run."""
    runs = chain(hashes, size)
    whole = text[: len(runs)] == text[size - 1 :] if len(runs) else np.zeros(0, bool)
    parts, owners = [runs[whole]], [text[: len(runs)][whole]]
    if len(text):
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        count = np.diff(np.r_[first, len(text)])
        for short in range(1, size):
            at = first[count == short]
            if len(at):
                parts.append(chain(hashes, short)[at])
                owners.append(text[at])
    return np.concatenate(parts), np.concatenate(owners)
