"""Detection and removal of text that repeats itself at a fixed distance, by a dictionary of basic factors.

Generated or badly scraped text often falls into a loop: the same words again and again. Such a
periodic run is a stretch of words in which each word equals the one ``period`` words before it.

The dictionary names every stretch of 1, 2, 4, ... words of a text, equal stretches alike; only
stretches that occur again are named at the next length. If a stretch recurs within twice its
length, its occurrences there form arithmetic progressions, and the distances to their first members
are the periods that a run at this place can have. Each proposal is extended as far as the text
repeats, and what several proposals find counts once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardiolens.llm.scan import WHITE, slices, text_bytes, without_words
from cardiolens.llm.word_ids import word_ids

LEAST = 12
CELLS = 1 << 21  # symbols compared at a time
RESULTS = {"text": "string", "n_words": "long", "n_removed": "long",
           "runs": "array<struct<start: long, length: long, period: long>>"}


class Runs(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def proposals(symbols: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, low, high) so that every symbol in [low, high) equals the one ``period`` further on.

    Each run of at least ``least`` symbols and two periods holds one of these stretches with its period.
    """
    at, key, length = np.arange(len(symbols)), symbols, 1
    name = np.full(len(symbols), -1, np.int64)
    found = [(np.zeros(0, np.int64),) * 3]
    while len(at) > 1:
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        again = np.append(key[1:] == key[:-1], False)
        # A run of shorter period than ``length`` is proposed at this length or a smaller one.
        if 4 * length - 1 > least:
            found.append(_recurring(at, again, length))
        repeated = again.copy()
        repeated[1:] |= again[:-1]
        number = np.cumsum(np.append(True, key[1:] != key[:-1]))[repeated]
        at = at[repeated]
        name[at] = number
        order = np.argsort(at, kind="stable")
        here, number = at[order], number[order]
        inside = here + length < len(symbols)
        next_name = name[here[inside] + length]
        name[at] = -1
        at, key = here[inside][next_name >= 0], (number[inside] * len(symbols) + next_name)[next_name >= 0]
        length *= 2
    period, low, high = (np.concatenate(x) for x in zip(*found))
    return _merged(period, low, high)


def _recurring(at: np.ndarray, again: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distances from each occurrence to the first member of every progression within twice the length.

    ``at`` lists the occurrences name by name; ``again`` tells whether the next entry has the same name.
    """
    gap = np.where(again, np.append(at[1:], 0) - at, -1)
    turns = np.flatnonzero(np.append(gap[1:] != gap[:-1], True))
    here = np.flatnonzero(again & (gap <= 2 * length))
    member, period, low = here, [], []
    while len(here):
        distance = at[member + 1] - at[here]
        near = again[member] & (distance <= 2 * length)
        here, member = here[near], member[near]
        period.append(distance[near])
        low.append(at[here])
        member = np.minimum(turns[np.searchsorted(turns, member)] + 1, len(at) - 1)
        here, member = here[again[member]], member[again[member]]
    if not period:
        return (np.zeros(0, np.int64),) * 3
    low = np.concatenate(low)
    return _merged(np.concatenate(period), low, low + length)


def _merged(period: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join stretches of one period that touch or overlap."""
    if not len(period):
        return period, low, high
    order = np.lexsort((low, period))
    period, low, high = period[order], low[order], high[order]
    shift = period * (int(high.max()) + 1)  # keeps the running maximum within each period
    reach = np.maximum.accumulate(high + shift) - shift
    new = np.append(True, (period[1:] != period[:-1]) | (low[1:] > reach[:-1]))
    return period[new], low[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(new) - 1)]


def _extended(symbols: np.ndarray, period: np.ndarray, at: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """Move each ``at`` towards ``limit`` for as long as the symbols equal those one period further on."""
    at, open_ = at.copy(), np.flatnonzero(at != limit)
    block = 8
    while len(open_):
        for part in np.array_split(open_, len(open_) * block // CELLS + 1):
            where = at[part, None] + (np.arange(block) if step > 0 else -1 - np.arange(block))
            inside = (where < limit[part, None]) if step > 0 else (where >= limit[part, None])
            where = np.where(inside, where, at[part, None] - (step < 0))
            same = inside & (symbols[where] == symbols[where + period[part, None]])
            at[part] += step * np.where(same.all(1), block, same.argmin(1))
            limit[part[~same.all(1)]] = at[part[~same.all(1)]]
        open_ = open_[at[open_] != limit[open_]]
        block = min(2 * block, CELLS)
    return at


def find_runs(symbols: np.ndarray, least: int = LEAST) -> Runs:
    """All longest stretches with their smallest period that hold two periods and ``least`` symbols."""
    period, low, high = proposals(symbols, least)
    if not len(period):
        return Runs(low, high, period)
    follows = np.append(period[1:] == period[:-1], False)
    high = _extended(symbols, period, high, np.where(follows, np.append(low[1:], 0), len(symbols) - period), 1)
    period, low, high = _merged(period, low, high)
    low = _extended(symbols, period, low, np.zeros_like(low), -1)
    length = high - low + period
    long = length >= np.maximum(least, 2 * period)
    start, length, period = low[long], length[long], period[long]
    order = np.lexsort((period, length, start))  # a stretch found with a multiple of its period counts once
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def remove_periodic_runs(docs: DataFrame, least: int = LEAST, carry: Sequence[str] = ()) -> DataFrame:
    """Find the periodic runs of every text and cut each down to its first period.

    Words stand between ASCII white space and are compared as they are. A run is a stretch of at least
    ``least`` words and two periods that cannot grow on either side. Takes text; returns the columns named
    in ``carry``, text without the repeated words and the white space after each, n_words, n_removed and
    ``runs``: start (word number from 0), length and period, in words, by start and period.

    A null text has no words and no runs and stays null. Every row is judged by itself, so repeated rows
    give repeated results. A carried column with the name of a result gives way to it.
    """
    carried = [c for c in carry if c not in RESULTS]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _cut_batch(part, least, carried)

    rows = docs.select(*carried, "text")
    types = {f.name: f.dataType.simpleString() for f in rows.schema} | RESULTS
    return rows.mapInArrow(cut, ", ".join(f"`{c}` {types[c]}" for c in [*carried, *RESULTS]))


def _cut_batch(batch: pa.RecordBatch, least: int, carry: Sequence[str]) -> pa.RecordBatch:
    data, start = text_bytes(batch["text"])
    words = word_ids(data, start, ~WHITE[data])
    text_of = np.repeat(np.arange(len(batch)), np.diff(words.first))
    # Numbers that differ from text to text keep runs within one text.
    runs = find_runs(text_of * (len(words.distinct) + 1) + words.id, least)
    repeated = np.zeros(len(text_of) + 1, np.int64)
    np.add.at(repeated, runs.start + runs.period, 1)
    np.add.at(repeated, runs.start + runs.length, -1)
    gone = np.cumsum(repeated[:-1]) > 0
    removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
    text = without_words(batch["text"], data, start, words.begin, np.flatnonzero(gone))
    owner = text_of[runs.start]
    spans = pa.StructArray.from_arrays([runs.start - words.first[owner], runs.length, runs.period], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32), spans)
    return pa.RecordBatch.from_pydict({c: batch[c] for c in carry} | {
        "text": text, "n_words": np.diff(words.first), "n_removed": np.diff(removed), "runs": lists})
