"""Removal of word passages that occur in an earlier document, by prefix-partitioned suffix trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardiolens.llm.repeats import SPAN, Repeats, Symbols, covered_spans, covered_symbols
from cardiolens.llm.scan import ranges, slices, without_words

LENGTH = 13
PHRASE = 4


def deep_nodes(table: pa.Table, length: int) -> pa.Table:
    """Windows below a suffix-tree node of ``length`` words that an earlier document also reaches.

    The tree grows from the root one word a level, for all suffixes of the group at once. Branches
    that hold a single document are leaves and leave the next level, so only suffixes with a repeat
    go deep. The nodes that remain at the last level are the group's repeats.
    """
    symbols = Symbols(table["content"].combine_chunks(), of_words=True)
    span = table["span"].to_numpy()
    at, count = span // SPAN, span % SPAN
    word = np.unique(symbols.hash, return_inverse=True)[1]
    place = ranges(symbols.first[:-1], count)
    doc, at = np.repeat(table["doc_id"].to_numpy(), count), ranges(at, count)
    node = np.zeros(len(place), np.int64)
    for depth in range(length):
        if not len(place):
            break
        node = np.unique(node * (len(word) + 1) + word[place + depth], return_inverse=True)[1]
        least, most = np.full(node.max() + 1, np.iinfo(np.int64).max), np.full(node.max() + 1, np.iinfo(np.int64).min)
        np.minimum.at(least, node, doc)
        np.maximum.at(most, node, doc)
        inner = (least < most)[node]
        node, place, doc, at, first_doc = node[inner], place[inner], doc[inner], at[inner], least[node[inner]]
    later = doc > first_doc if len(place) else np.zeros(0, bool)
    return pa.table({"doc_id": doc[later], "span": at[later] * SPAN + 1})


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, phrase: int = PHRASE,
                             carry: Sequence[str] = ()) -> DataFrame:
    """Cut every word covered by ``length`` consecutive words that also occur in an earlier document.

    Earlier means a smaller doc_id. Words are what stands between ASCII white space, compared as they
    are; passages are judged on the input. Takes doc_id and text; returns doc_id, text without the
    removed words and the white space after each, n_words and n_removed, and the columns named in
    ``carry`` unchanged. A null text has no words and stays null. Texts without a doc_id are kept
    whole and match nothing. Rows that repeat a doc_id must repeat its text and count as one document.
    """
    what = Repeats(length, phrase, of_words=True, across=True)
    spans = covered_spans(docs, what, partial(deep_nodes, length=length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _cut_batch(part, length, carry)

    kept = docs.select("doc_id", "text", *carry)
    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    schema = ", ".join(f"`{c}` {types[c]}" for c in ["doc_id", "text", *carry])
    return kept.join(spans.withColumnRenamed("spans", "_covered"), "doc_id", "left").mapInArrow(cut, f"{schema}, n_words long, n_removed long")


def _cut_batch(batch: pa.RecordBatch, length: int, carry: Sequence[str]) -> pa.RecordBatch:
    symbols = Symbols(batch["text"], of_words=True)
    gone = covered_symbols(batch["_covered"], symbols.first, length)
    removed = np.concatenate([[0], np.cumsum(gone)])[symbols.first]
    text = without_words(batch["text"], symbols.data, symbols.start, symbols.begin, np.flatnonzero(gone))
    return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": text} | {c: batch[c] for c in carry}
                                      | {"n_words": np.diff(symbols.first), "n_removed": np.diff(removed)})
