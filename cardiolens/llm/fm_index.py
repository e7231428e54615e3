"""Benchmark decontamination: each shard of training text is searched through an FM-index.

A phrase is a window of consecutive benchmark words. Words that no phrase uses split the training
text, and only stretches long enough to hold a phrase enter the shard's index. Backward search
through the ranks of a wavelet matrix finds all phrases at once, occurrences are located from
sampled suffix positions, and their words merge into removal spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.scan import LOWER, Words, distinct_pairs, ranges, slices, text_bytes, without_words, words

WINDOW = 10
BLOCK_BYTES = 8 << 20
SAMPLE_EVERY = 8
BREAKS = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def lower_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Bytes and starts of all texts, and their words once A-Z are lower-cased: letters, digits and
    everything beyond ASCII."""
    data, start = text_bytes(texts)
    return data, start, words(LOWER[data], start, BREAKS)


class Phrases:
    """The distinct phrases of some benchmark items, by length, with the items that hold them."""

    def __init__(self, items: pa.Table, window: int):
        found = lower_words(items["text"].combine_chunks())[2]
        ids = items["item_id"].to_numpy()
        self.vocabulary = np.unique(found.hash)
        symbol = np.searchsorted(self.vocabulary, found.hash) + 2
        n = np.diff(found.first)
        self.by_length = []
        for length in np.unique(np.minimum(n[n > 0], window)):
            own = np.flatnonzero(np.minimum(n, window) == length)
            count = n[own] - length + 1
            at = ranges(found.first[own], count)
            rows, of = np.unique(symbol[at[:, None] + np.arange(length)], axis=0, return_inverse=True)
            phrase, item = distinct_pairs(of.ravel(), np.repeat(ids[own], count))
            self.by_length.append((rows, np.searchsorted(phrase, np.arange(len(rows) + 1)), item))

    def shortest(self) -> int:
        return self.by_length[0][0].shape[1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling; the last symbol is unique."""
    rank, step = np.unique(text, return_inverse=True)[1], 1
    while rank.max() + 1 < len(text):
        after = np.zeros(len(text), np.int64)
        after[:-step] = rank[step:] + 1
        rank, step = np.unique(rank * (len(text) + 1) + after, return_inverse=True)[1], step * 2
    order = np.empty(len(text), np.int64)
    order[rank] = np.arange(len(text))
    return order


class FMIndex:
    """Counts and locates phrases in a text of symbols from 1 up; 0 closes the text."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        order = suffix_array(text)
        sampled = order % SAMPLE_EVERY == 0
        self.sampled, self.samples, self.sample_no = sampled, order[sampled], np.cumsum(sampled) - 1
        last = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros))
            last = np.concatenate([last[~ones], last[ones]])

    def rank(self, symbol: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How often each symbol stands before ``stop`` in the transformed text."""
        begin = np.zeros_like(stop)
        for bit, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            begin, stop = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (begin, stop))
        return stop - begin

    def before(self, place: np.ndarray) -> np.ndarray:
        """Suffix-order place of the suffix that starts one symbol earlier."""
        symbol, at = np.zeros_like(place), place
        for bit, zeros in self.levels:
            one = zeros[at + 1] == zeros[at]
            symbol |= one.astype(np.int64) << bit
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return self.smaller[symbol] + self.rank(symbol, place)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long phrases (one a row): phrase index and text position."""
        row = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        begin, stop = np.zeros(len(row), np.int64), np.full(len(row), len(self.sampled))
        for symbol in phrases[row].T[::-1]:
            begin, stop = (self.smaller[symbol] + self.rank(symbol, x) for x in (begin, stop))
        found = stop > begin
        row, begin, count = row[found], begin[found], (stop - begin)[found]
        place, steps = ranges(begin, count), np.zeros(int(count.sum()), np.int64)
        while (walk := np.flatnonzero(~self.sampled[place])).size:
            place[walk] = self.before(place[walk])
            steps[walk] += 1
        return np.repeat(row, count), self.samples[self.sample_no[place]] + steps


def search(found: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of all phrases in a shard: first word, number of words, and the (word, item) pairs."""
    nothing = np.zeros(0, np.int64)
    if not phrases.by_length or not len(found.hash):
        return nothing, nothing, np.zeros((2, 0), np.int64)
    symbol = np.minimum(np.searchsorted(phrases.vocabulary, found.hash), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[symbol] == found.hash
    new = np.ones(len(known) + 1, bool)
    new[1:-1] = known[1:] != known[:-1]
    new[found.first] = True
    begin = np.flatnonzero(new)
    length = np.diff(begin)
    long = known[begin[:-1]] & (length >= phrases.shortest())
    begin, length = begin[:-1][long], length[long]
    if not len(begin):
        return nothing, nothing, np.zeros((2, 0), np.int64)
    word = ranges(begin, length + 1)  # one separator after each stretch
    text = symbol[np.minimum(word, len(symbol) - 1)] + 2
    text[np.cumsum(length + 1) - 1] = 1
    index = FMIndex(text)
    at, size, pairs = [], [], []
    for rows, first, items in phrases.by_length:
        row, place = index.find(rows)
        at.append(word[place])
        size.append(np.full(len(place), rows.shape[1]))
        count = first[row + 1] - first[row]
        pairs.append(np.stack([np.repeat(word[place], count), items[ranges(first[row], count)]]))
    return np.concatenate(at), np.concatenate(size), np.concatenate(pairs, axis=1)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                          block_bytes: int = BLOCK_BYTES, carry: Sequence[str] = ()) -> DataFrame:
    """Cut every word of a training text that lies in ``window`` consecutive words of a benchmark item.

    An item of fewer words counts as one phrase; one without words is ignored. Takes doc_id and text of
    ``docs`` and item_id and text of ``benchmark``; returns doc_id, text without the words found and what
    follows each up to the next word, the columns named in ``carry``, n_words, n_hit and items (the
    distinct item_ids found, in order). A null text has no words and stays null. Items without an
    item_id are searched for like others but not listed. Repeated rows are treated alike.

    Items are sent to the tasks in blocks of about ``block_bytes``, each searched in a pass of its own.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    kept = docs.select("doc_id", "text", *carry)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    marked = kept.withColumns({"_hits": F.array().cast("array<bigint>"), "_items": F.array().cast("array<bigint>")})
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        phrases = Phrases(own.fillna(NO_ITEM, "item_id").toArrow(), window)
        last = block == blocks - 1
        marked = marked.mapInArrow(_search_pass(phrases, last), columns + (
            ", n_words long, n_hit long, items array<long>" if last else ", _hits array<long>, _items array<long>"))
    return marked


NO_ITEM = -(1 << 63)


def _search_pass(phrases: Phrases, last: bool):
    """Marks the hits of some phrases; the last pass also cuts all that are marked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                marked = _mark_batch(part, phrases)
                yield _cut_batch(marked) if last else marked
    return run


def _lists(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    """One list of values per row; ``owner`` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), pa.array(values))


def _joined(batch: pa.RecordBatch, column: str, owner: np.ndarray, values: np.ndarray) -> pa.Array:
    """The column's lists with more values, each once and in order."""
    have = np.repeat(np.arange(len(batch)), batch[column].value_lengths().to_numpy(zero_copy_only=False))
    owner, values = distinct_pairs(np.concatenate([have, owner]),
                                   np.concatenate([batch[column].flatten().to_numpy(), values]))
    return _lists(owner, values, len(batch))


def _mark_batch(batch: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    found = lower_words(batch["text"])[2]
    at, size, pairs = search(found, phrases)
    hit = np.unique(ranges(at, size))
    of = np.searchsorted(found.first, hit, "right") - 1
    holder = np.searchsorted(found.first, pairs[0], "right") - 1
    columns = {c: batch[c] for c in batch.schema.names}
    columns["_hits"] = _joined(batch, "_hits", of, hit - found.first[of])
    columns["_items"] = _joined(batch, "_items", holder, pairs[1])
    return pa.RecordBatch.from_pydict(columns)


def _cut_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, start, found = lower_words(batch["text"])
    counts = batch["_hits"].value_lengths().to_numpy(zero_copy_only=False)
    hit = np.repeat(found.first[:-1], counts) + batch["_hits"].flatten().to_numpy()
    items = batch["_items"]
    listed = items.flatten().to_numpy()
    owner = np.repeat(np.arange(len(batch)), items.value_lengths().to_numpy(zero_copy_only=False))
    named = listed != NO_ITEM
    columns = {c: batch[c] for c in batch.schema.names if c not in ("_hits", "_items")}
    columns["text"] = without_words(batch["text"], data, start, found.begin, hit)
    return pa.RecordBatch.from_pydict(columns | {"n_words": np.diff(found.first), "n_hit": counts.astype(np.int64),
                                                 "items": _lists(owner[named], listed[named], len(batch))})
