"""Grouping of spelling variants: rare words that differ from a frequent one by a single letter.

Each word's possible edits are generated and looked up in Bloom filters of the vocabulary, which every
task holds. Nearly all edits end there; only those that may be words travel to an exact join with
the vocabulary, which removes the filters' errors. The filters are split by word length, and each word sets
its bits in one 64-bit block, so a lookup reads memory once. Their total size has a fixed bound: a larger
vocabulary sends more edits to the join, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.scan import LOWER, mix, slices, text_bytes
from cardiolens.llm.word_ids import word_ids
from cardiolens.sources.tables import materialise

LEAST_LENGTH = 7
LEAST_COUNT = 2
RATIO = 10
# Lower-case letters that an edit can put in: a to z and U+00C0 to U+00FF.
ALPHABET = np.array([*range(97, 123), *range(0xC0, 0x100)], np.uint8)
FILTER_BLOCKS = 8 << 20  # of 64 bits each, over all word lengths
LONGEST_SHARD = 64       # longer words share a filter
EDITS_A_TASK = 200_000_000
CELLS = 1 << 20          # edits looked up at a time


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to the letters A-Z, a-z and U+00C0 to U+00FF."""
    low = data | 0x20
    letter = (low >= 97) & (low <= 122)
    lead = data == 0xC3
    letter |= lead
    letter[1:] |= lead[:-1]
    return letter


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """How often each word of at least ``least_length`` letters occurs: (word, n). Only A-Z are put in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, start = text_bytes(part["text"])
                words = word_ids(LOWER[data], start, letter_bytes(data))
                n = np.bincount(words.id, minlength=len(words.distinct))
                distinct = words.distinct.cast(pa.large_string())
                long = pc.greater_equal(pc.utf8_length(distinct), least_length)
                yield pa.RecordBatch.from_pydict({"word": distinct.filter(long).cast(pa.string()), "n": pa.array(n).filter(long)})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of each word length, with their letters as a matrix of one byte each."""
    length = pc.utf8_length(batch["word"]).to_numpy()
    for size in np.unique(length):
        rows = np.flatnonzero(length == size)
        text = "".join(batch["word"].take(pa.array(rows)).to_pylist()).encode("latin-1")
        yield rows, np.frombuffer(text, np.uint8).reshape(len(rows), size)


def _terms(letters: np.ndarray, place: np.ndarray) -> np.ndarray:
    """What a letter at a place adds to its word's hash."""
    return mix(place.astype(np.uint64) * np.uint64(256) + letters.astype(np.uint64) + np.uint64(1))


def _bits(key: np.ndarray) -> np.ndarray:
    """Four bits of a block, chosen by the lower half of a hash."""
    out = np.zeros(key.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        out |= np.uint64(1) << ((key >> np.uint64(shift)) & np.uint64(63))
    return out


class Filters:
    """Blocked Bloom filters by word length; ``blocks`` tells how many blocks each length has, a power of two."""

    def __init__(self, blocks: dict[int, int], bits: dict[int, np.ndarray] | None = None):
        self.blocks, self.bits = blocks, bits or {}

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        key = mix(hashes + np.uint64(length))
        blocks = self.blocks.get(min(length, LONGEST_SHARD), 1)
        return (key >> np.uint64(32)) & np.uint64(blocks - 1), _bits(key)

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        bits = self.bits.get(min(length, LONGEST_SHARD))
        if bits is None:
            return np.zeros(hashes.shape, bool)
        block, mask = self.place(hashes, length)
        return (bits[block] & mask) == mask


def build_filters(words: DataFrame, most: int = FILTER_BLOCKS) -> Filters:
    """Filters of all words, with 32 bits a word while ``most`` blocks allow."""
    shard = F.least(F.char_length("word"), F.lit(LONGEST_SHARD))
    sizes = {r["shard"]: r["count"] for r in words.groupBy(shard.alias("shard")).count().collect()}
    share = min(0.5, most / 2 / max(1, sum(sizes.values())))
    filters = Filters({s: 1 << max(0, int(np.ceil(np.log2(max(1, n * share))))) for s, n in sizes.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in _by_length(batch):
                size = letters.shape[1]
                block, mask = filters.place(_terms(letters, np.arange(size)).sum(1, dtype=np.uint64), size)
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(rows), min(size, LONGEST_SHARD)),
                                                  "block": block.astype(np.int64), "mask": mask.view(np.int64)})

    placed = words.select("word").mapInArrow(place, "shard long, block long, mask long")
    table = placed.groupBy("shard", "block").agg(F.bit_or("mask").alias("mask")).toArrow()
    shards, block, mask = (table[c].to_numpy() for c in ("shard", "block", "mask"))
    for s in sizes:
        filters.bits[s] = np.zeros(filters.blocks[s], np.uint64)
        filters.bits[s][block[shards == s]] = mask[shards == s].view(np.uint64)
    return filters


def _edits(letters: np.ndarray, filters: Filters, least_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, edited letters) for edits that may be words: one letter less, or a letter later in the alphabet.

    The other word of a pair has the opposite edit, so each pair is proposed once.
    """
    rows, size = letters.shape
    terms = _terms(letters, np.arange(size))
    whole = terms.sum(1, dtype=np.uint64)
    if size > least_length:
        moved = _terms(letters[:, 1:], np.arange(size - 1))  # letters after the missing one move up
        after = np.zeros_like(terms)
        after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        last_alike = np.ones(letters.shape, bool)  # of equal neighbours, only the last one is left out
        last_alike[:, :-1] = letters[:, 1:] != letters[:, :-1]
        row, place = np.nonzero(last_alike & filters.may_hold(before + after, size - 1))
        if len(row):
            keep = np.arange(size - 1) + (np.arange(size - 1) >= place[:, None])
            yield row, np.take_along_axis(letters[row], keep, axis=1)
    step = max(1, CELLS // (rows * len(ALPHABET)))
    for at in range(0, size, step):
        places = np.arange(at, min(size, at + step))
        old = letters[:, places, None]
        hashes = (whole[:, None] - terms[:, places])[:, :, None] + _terms(ALPHABET[None, :], places[:, None])
        row, place, new = np.nonzero((ALPHABET > old) & filters.may_hold(hashes, size))
        if len(row):
            changed = letters[row]
            changed[np.arange(len(row)), places[place]] = ALPHABET[new]
            yield row, changed


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, each once: (word, n, near, near_n)."""
    filters = words.sparkSession.sparkContext.broadcast(build_filters(words))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in _by_length(batch):
                most = max(1, CELLS // (8 * letters.shape[1]))
                for at in range(0, len(rows), most):
                    for row, changed in _edits(letters[at:at + most], filters.value, least_length):
                        own = batch.take(pa.array(rows[at + row]))
                        near = [x.tobytes().decode("latin-1") for x in changed]
                        yield pa.RecordBatch.from_pydict({"word": own["word"], "n": own["n"], "near": pa.array(near, pa.string())})

    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    tasks = int(letters * len(ALPHABET) // EDITS_A_TASK) + 1
    possible = words.repartition(tasks, "word").mapInArrow(probe, "word string, n long, near string")
    return possible.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the end: (word, root). Each turn doubles the steps taken."""
    roots = materialise(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialise(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                   ratio: float = RATIO) -> DataFrame:
    """Group the words of all texts by their established spelling.

    Words are longest runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z put in lower case, that have
    ``least_length`` letters and occur ``least_count`` times. Words are near if one inserted, deleted or replaced
    letter tells them apart. A word's ``form`` is its most frequent near word (of equals, the first in code-point
    order) if that occurs at least ``ratio`` times as often, else null. ``root`` follows forms to the last; it is
    the word itself if it has none.

    Takes text; returns word, form, root, n (occurrences), n_near (near words) and form_n. Null and empty texts have
    no words, and every repeated row counts. ``ratio`` must exceed 1, so that forms cannot lead back to a word.
    """
    if ratio <= 1:
        raise ValueError(f"ratio must exceed 1, got {ratio}")
    words = materialise(word_counts(docs, least_length).where(F.col("n") >= least_count), "vocabulary")
    pairs = near_words(words, least_length)
    sides = F.explode(F.array(F.struct(F.col("word"), F.col("near"), F.col("near_n")),
                              F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = pairs.select(sides.alias("side")).select("side.*").groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.order")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form_n >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("form_n"))).alias("to"))
    judged = materialise(judged.select("word", "to.form", "n", "n_near", "to.form_n"), "variants")
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
