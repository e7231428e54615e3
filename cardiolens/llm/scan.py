"""Vectorised reading of text batches: words, hashes and the stretches that equal strings share.

Texts stay in Arrow's layout, one run of bytes with offsets, so every step is a few passes of
NumPy over all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the public-domain SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def randoms(n: int) -> np.ndarray:
    """The first ``n`` of a fixed sequence of odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


OF_BYTE = randoms(256)
STEPS = randoms(64)


def slices(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose ``column`` holds about ``most`` bytes each; a longer text stands alone."""
    size = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(size) // most
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-2)) if len(part) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each starts (one more entry than texts). Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    start = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[start[0]:start[-1]]
    return data, start - start[0]


class Words(NamedTuple):
    begin: np.ndarray  # first byte of each word
    end: np.ndarray    # byte after each word
    first: np.ndarray  # index of each text's first word (one more entry than texts)
    hash: np.ndarray   # 64-bit hash of each word's bytes


def words(data: np.ndarray, start: np.ndarray, breaks: np.ndarray = WHITE) -> Words:
    """The words of all texts: longest runs of bytes that are not in the table ``breaks``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edge = start[1:-1]
    edge = edge[inside[edge] & inside[edge + 1]]  # two texts that touch without white space
    begins[edge] = ends[edge] = True
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    if not len(begin):
        return Words(begin, end, np.zeros(len(start), np.int64), np.zeros(0, np.uint64))
    length = end - begin
    letters = np.flatnonzero(inside[1:-1])
    place = np.arange(len(letters)) - np.repeat(np.cumsum(length) - length, length)
    power = np.multiply.accumulate(np.full(int(length.max()), STEPS[0], np.uint64))
    value = OF_BYTE[data[letters]] * power[place]
    hashes = mix(np.add.reduceat(value, np.cumsum(length) - length))
    return Words(begin, end, np.searchsorted(begin, start), hashes)


def ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """begin, begin+1, ... for ``length`` steps, for all pairs end to end."""
    before = np.cumsum(length) - length
    return np.repeat(begin - before, length) + np.arange(int(length.sum()))


def distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of two columns, sorted."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def without_words(texts: pa.Array, data: np.ndarray, start: np.ndarray, begin: np.ndarray, gone: np.ndarray) -> pa.Array:
    """The texts less some words; each takes along what follows it up to the next word or the
    text's end. ``begin`` holds the first byte of every word, ``gone`` the indexes of those to remove."""
    follows = np.append(begin[1:], len(data))
    ends = start[np.searchsorted(start, begin, "right")]
    keep = np.ones(len(data), bool)
    keep[ranges(begin[gone], (np.minimum(follows, ends) - begin)[gone])] = False
    offsets = np.concatenate([[0], np.cumsum(keep)])[start].astype(np.int32)
    valid = None if not texts.null_count else pa.array(texts.is_valid()).buffers()[1]
    return pa.Array.from_buffers(pa.string(), len(texts), [valid, pa.py_buffer(offsets), pa.py_buffer(data[keep])])


def rolling_hash(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols from each position on, by joining hashes of doubled length."""
    out, have, step = symbols, 1, 1
    while have < length:
        shift = min(have, length - have)
        if len(out) <= shift:
            return out[:0]
        out = out[:-shift] * STEPS[step] + out[shift:]
        have, step = have + shift, step + 1
        out ^= out >> np.uint64(29)
    return out


def sliding_min(x: np.ndarray, length: int) -> np.ndarray:
    """Smallest of the ``length`` values from each position on."""
    have = 1
    while have < length:
        shift = min(have, length - have)
        if len(x) <= shift:
            return x[:0]
        x = np.minimum(x[:-shift], x[shift:])
        have += shift
    return x


class Stretches(NamedTuple):
    text: np.ndarray    # index of the text
    at: np.ndarray      # first window's position within its text
    windows: np.ndarray  # number of windows
    phrase: np.ndarray  # hash of the phrase that all windows of the stretch share
    whole: np.ndarray   # hash of the whole stretch


def stretches(symbols: np.ndarray, first: np.ndarray, window: int, phrase: int) -> Stretches:
    """Split the windows of each text into stretches that share their lowest-hashed phrase.

    ``first`` tells where each text's symbols start. Which phrase of a window counts depends on
    nothing but the window, so equal windows stand in stretches of the same phrase wherever they
    occur, and comparing stretches phrase by phrase misses no repeat.
    """
    order = rolling_hash(symbols, phrase)
    place = np.arange(len(order), dtype=np.uint64)
    lowest = sliding_min((mix(order) & np.uint64(0xFFFFFFFF00000000)) | place, window - phrase + 1)
    last = np.maximum(first[1:] - window + 1, first[:-1])
    change = np.zeros(len(lowest) + 1, np.int64)
    np.add.at(change, first[:-1][last > first[:-1]], 1)
    np.add.at(change, last[last > first[:-1]], -1)
    valid = np.cumsum(change[:-1]) > 0
    new = np.ones(len(lowest), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | ~valid[:-1]
    begin = np.flatnonzero(new & valid)
    stop = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True)) + 1 if len(valid) else begin
    text = np.searchsorted(first, begin, "right") - 1
    whole = rolling_hash(symbols, window)
    count = stop - begin
    both = mix(whole[begin] + STEPS[60] * whole[stop - 1] + count.astype(np.uint64))
    return Stretches(text, begin - first[text], count, order[(lowest[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64)], both)
