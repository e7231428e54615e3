"""Exact word numbers for texts of any length, with a few bytes of memory for each letter."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class WordIds(NamedTuple):
    begin: np.ndarray    # first byte of each word
    end: np.ndarray      # byte after each word
    first: np.ndarray    # index of each text's first word (one more entry than texts)
    id: np.ndarray       # equal words have equal numbers
    distinct: pa.Array   # the word of each number, as bytes


def word_ids(data: np.ndarray, start: np.ndarray, letter: np.ndarray) -> WordIds:
    """The words of all texts: longest runs of bytes that ``letter`` marks, within one text.

    ``data`` holds the bytes of all texts and ``start`` where each begins (one more entry than texts).
    """
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    edge = start[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    edge = edge[letter[edge] & letter[edge - 1]]  # two texts that touch without a break
    begins[edge], ends[edge - 1] = True, True
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    offsets = np.zeros(len(begin) + 1, np.int64)
    np.cumsum(end - begin, out=offsets[1:])
    words = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])])
    coded = words.dictionary_encode()
    return WordIds(begin, end, np.searchsorted(begin, start), coded.indices.to_numpy(), coded.dictionary)
