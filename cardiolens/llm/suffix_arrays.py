"""Removal of repeated byte strings by longest previous factors in suffix order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardiolens.llm.repeats import SPAN, Repeats, Symbols, covered_spans, covered_symbols
from cardiolens.llm.scan import ranges, slices, text_bytes

LENGTH = 100
PHRASE = 24


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each position's suffix among all, compared over ``depth`` bytes, by prefix doubling."""
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    rank, have = padded.astype(np.int64), 1
    while have < depth:
        shift = min(have, depth - have)
        pair = rank[:-shift] * (int(rank.max()) + 1) + rank[shift:]
        # Up to seven bytes fit in one number as they are; longer prefixes are ranked by sorting.
        rank = pair if have + shift <= 4 else np.unique(pair, return_inverse=True)[1]
        have += shift
    return rank[:len(data)]


def previous_factors(table: pa.Table, length: int) -> pa.Table:
    """Windows whose longest previous factor reaches ``length`` bytes, among the stretches of a group.

    Suffixes are sorted over ``length`` bytes, equal ones by text position. The previous smaller
    position in suffix order that shares so long a prefix then stands right before a suffix, so the
    factor reaches ``length`` exactly where two neighbours have the same rank. Neighbours of the same
    place come from repeated rows and are one suffix.
    """
    data, start = text_bytes(table["content"].combine_chunks())
    span = table["span"].to_numpy()
    doc, at, count = table["doc_id"].to_numpy(), span // SPAN, span % SPAN
    rank = suffix_ranks(data, length)[ranges(start[:-1], count)]
    doc, at = np.repeat(doc, count), ranges(at, count)
    order = np.lexsort((at, doc, rank))
    here, before = order[1:], order[:-1]
    reaches = here[(rank[here] == rank[before]) & ((doc[here] != doc[before]) | (at[here] != at[before]))]
    return pa.table({"doc_id": doc[reaches], "span": at[reaches] * SPAN + 1})


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, phrase: int = PHRASE) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start; strings are judged on
    the input, and never reach across documents. Takes doc_id and text; returns doc_id, n_bytes, kept
    (the remaining UTF-8 bytes, which may split a character) and removed, an array of (start, stop).
    A null text is empty. Texts without a doc_id are kept whole and match nothing. Rows that repeat a
    doc_id must repeat its text and count as one document.
    """
    what = Repeats(length, phrase, of_words=False, across=False)
    spans = covered_spans(docs, what, partial(previous_factors, length=length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _cut_batch(part, length)

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, stop: long>>")


def _cut_batch(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    symbols = Symbols(batch["text"], of_words=False)
    gone = covered_symbols(batch["spans"], symbols.start, length)
    begins, ends = gone.copy(), gone.copy()
    begins[1:] &= ~gone[:-1]
    ends[:-1] &= ~gone[1:]
    edge = symbols.start[1:-1]
    edge = edge[(edge > 0) & (edge < len(gone))]
    begins[edge] = gone[edge]
    ends[edge - 1] = gone[edge - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    runs = np.searchsorted(begin, symbols.start)
    base = np.repeat(symbols.start[:-1], np.diff(runs))
    kept = np.concatenate([[0], np.cumsum(~gone)])[symbols.start].astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], ["start", "stop"])
    return pa.RecordBatch.from_pydict({
        "doc_id": batch["doc_id"], "n_bytes": np.diff(symbols.start),
        "kept": pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(kept), pa.py_buffer(symbols.data[~gone])]),
        "removed": pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pairs)})
