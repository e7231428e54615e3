"""Finding windows that repeat anywhere in a corpus, without sending every window around.

A window is ``window`` consecutive symbols (bytes or words) of one text. Windows are filed under
the lowest-hashed phrase they contain, so neighbours share a file and travel as one stretch, and
equal windows always meet in the same file. Three steps then decide every window:

1. Of equal whole stretches, all but the first are covered. This settles most copies by their
   hashes alone.
2. The remaining stretches of a phrase differ somewhere. Only their text is sent to groups of
   bounded size, where an index over their suffixes finds the windows that they share. A phrase with
   too many stretches for a group has its windows settled one by one, by their hashes.
3. Covered windows return to their documents as spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.scan import OF_BYTE, mix, ranges, rolling_hash, slices, stretches, text_bytes, words
from cardiolens.sources.tables import materialise

GROUP_STRETCHES = 20_000
SPAN = 1 << 10  # a span is its first window's position times this, plus its number of windows


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat.

    ``of_words`` takes words as symbols instead of bytes. With ``across`` a window is covered only if
    it occurs in a document with a smaller doc_id; without, an earlier start in the same one counts too.
    """

    window: int
    phrase: int
    of_words: bool
    across: bool


class Symbols:
    """The symbols of a batch of texts and the bytes they stand on."""

    def __init__(self, texts: pa.Array, of_words: bool):
        self.data, self.start = text_bytes(texts)
        if of_words:
            found = words(self.data, self.start)
            self.hash, self.first, self.begin, self.end = found.hash, found.first, found.begin, found.end
        else:
            self.hash, self.first = OF_BYTE[self.data], self.start
            self.begin = np.arange(len(self.data))
            self.end = self.begin + 1


def covered_spans(docs: DataFrame, what: Repeats, find_shared: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """All windows that occur earlier: doc_id and ``spans``, an array of positions (see ``SPAN``).

    ``find_shared`` gets the stretches of a group (doc_id, span, content) and returns doc_id and span
    of the windows that start earlier in another of them.
    """
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _stretch_rows(part, what)

    rows = docs.mapInArrow(split, "phrase long, whole long, doc_id long, span long, later boolean")
    same_phrase = Window.partitionBy("phrase")
    same_text = Window.partitionBy("phrase", "whole").orderBy("doc_id", "span")
    earlier = (F.col("doc_id") > F.first("doc_id").over(same_text)) if what.across else F.rank().over(same_text) > 1
    judged = (rows.repartition("phrase")
              .withColumn("later", F.col("later") | earlier)
              .withColumn("shared", F.min("whole").over(same_phrase) != F.max("whole").over(same_phrase))
              .withColumn("crowded", F.count("*").over(same_phrase) > GROUP_STRETCHES)
              .filter("later OR shared")
              .select("doc_id", "span", "later", F.when(~F.col("later"), F.col("phrase")).alias("phrase"), "crowded"))
    judged = materialise(judged, "repeats")
    unclear = judged.filter("NOT later")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _stretch_texts(part, what)

    def find(group: pa.Table) -> pa.Table:
        return find_shared(group)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _window_rows(part, what, crowded)

    # Few by nature: each has more than GROUP_STRETCHES stretches.
    crowded = np.array([r.phrase for r in unclear.filter("crowded").select("phrase").distinct().collect()], np.int64)
    unclear = unclear.filter("NOT crowded")
    groups = max(1, -(-unclear.count() // GROUP_STRETCHES))
    texts = (unclear.groupBy("doc_id").agg(F.collect_set(F.struct("phrase", "span")).alias("stretches"))
             .join(docs, "doc_id").mapInArrow(cut, "phrase long, doc_id long, span long, content binary"))
    shared = (texts.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(groups)).cast("int"))
              .groupBy("part").applyInArrow(find, "doc_id long, span long"))
    if len(crowded):
        windows = docs.mapInArrow(hashed, "phrase long, own long, doc_id long, span long")
        shared = shared.unionAll(_later_windows(materialise(windows, "windows"), what))
    return (judged.filter("later").select("doc_id", "span").unionAll(shared)
            .groupBy("doc_id").agg(F.collect_list("span").alias("spans")))


def _stretch_rows(batch: pa.RecordBatch, what: Repeats) -> pa.RecordBatch:
    """The stretches of some texts. Those that repeat within the batch are already marked as later."""
    symbols = Symbols(batch["text"], what.of_words)
    found = stretches(symbols.hash, symbols.first, what.window, what.phrase)
    doc = batch["doc_id"].to_numpy(zero_copy_only=False)[found.text]
    order = np.lexsort((found.at, doc, found.whole, found.phrase))
    phrase, whole, doc, at = found.phrase[order], found.whole[order], doc[order], found.at[order]
    new = np.ones(len(order), bool)
    new[1:] = (phrase[1:] != phrase[:-1]) | (whole[1:] != whole[:-1])
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    # The same place again is a repeated row, not a repeat.
    later = doc > doc[head] if what.across else (doc != doc[head]) | (at != at[head])
    # What is decided needs no company: dealing it at random keeps frequent phrases from crowding one task.
    spread = mix(mix(doc.astype(np.uint64)) + at.astype(np.uint64))
    return pa.RecordBatch.from_pydict({
        "phrase": np.where(later, spread, phrase).view(np.int64), "whole": whole.view(np.int64), "doc_id": doc,
        "span": at * SPAN + found.windows[order], "later": later})


def _later_windows(windows: DataFrame, what: Repeats) -> DataFrame:
    """doc_id and span of the windows that an equal one precedes, told by the hashes of phrase and window.

    The first of equal windows is found by partial minima. What is more frequent than a group may be
    large is rare enough to be sent to every task, so no task receives all copies of a window.
    """
    key, place = ["phrase", "own"], F.struct("doc_id", "span")
    first = materialise(windows.groupBy(*key).agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1"), "firsts")
    often, seldom = (first.filter(F.col("copies") > GROUP_STRETCHES), first.filter(F.col("copies") <= GROUP_STRETCHES))
    marked = windows.join(F.broadcast(often.drop("copies")), key, "left")
    met = marked.filter("first IS NULL").drop("first").join(seldom.drop("copies"), key)
    later = F.col("doc_id") > F.col("first.doc_id") if what.across else place > F.col("first")
    return marked.filter("first IS NOT NULL").unionByName(met).filter(later).select("doc_id", "span")


def _window_rows(batch: pa.RecordBatch, what: Repeats, phrases: np.ndarray) -> pa.RecordBatch:
    """The windows of all stretches of some phrases, with their hashes. Equal
    stretches that are covered as a whole are left out."""
    symbols = Symbols(batch["text"], what.of_words)
    found = stretches(symbols.hash, symbols.first, what.window, what.phrase)
    doc = batch["doc_id"].to_numpy(zero_copy_only=False)
    listed = np.flatnonzero(np.isin(found.phrase.view(np.int64), phrases))
    phrase, whole, owner, at = found.phrase[listed], found.whole[listed], found.text[listed], found.at[listed]
    order = np.lexsort((at, doc[owner], whole, phrase))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(phrase[order]) != 0) | (np.diff(whole[order]) != 0)
    if what.across:  # copies within the first document are not covered as a whole
        head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        new = doc[owner[order]] == doc[owner[order]][head]
    first = order[new]
    count = found.windows[listed][first]
    owner, phrase, at = np.repeat(owner[first], count), np.repeat(phrase[first], count), ranges(at[first], count)
    own = rolling_hash(symbols.hash, what.window)[symbols.first[owner] + at]
    return pa.RecordBatch.from_pydict({"phrase": phrase.view(np.int64), "own": own.view(np.int64), "doc_id": doc[owner], "span": at * SPAN + 1})


def _stretch_texts(batch: pa.RecordBatch, what: Repeats) -> pa.RecordBatch:
    """The text of the listed stretches."""
    symbols = Symbols(batch["text"], what.of_words)
    listed = batch["stretches"]
    owner = np.repeat(np.arange(len(batch)), listed.value_lengths().to_numpy(zero_copy_only=False))
    phrase, span = (x.to_numpy(zero_copy_only=False) for x in listed.flatten().flatten())
    at, count = span // SPAN, span % SPAN
    head = symbols.first[owner] + at
    begin, end = symbols.begin[head], symbols.end[head + count + what.window - 2]
    content = symbols.data[ranges(begin, end - begin)]
    offsets = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
    return pa.RecordBatch.from_pydict({
        "phrase": phrase, "doc_id": batch["doc_id"].take(pa.array(owner)), "span": at * SPAN + count,
        "content": pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(offsets), pa.py_buffer(content)])})


def covered_symbols(spans: pa.Array, first: np.ndarray, window: int) -> np.ndarray:
    """For each symbol of a batch, whether any covered window holds it."""
    counts = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    span = spans.flatten().to_numpy(zero_copy_only=False)
    begin = np.repeat(first[:-1], counts) + span // SPAN
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + span % SPAN + window - 1, -1)
    return np.cumsum(change[:-1]) > 0
