"""Near-duplicate documents by b-bit MinHash, with every link confirmed on the full shingle sets.

1. Each document gets 128 minima of its five-word shingles. Groups of four minima are its bands;
   two low bits of each minimum are packed into 32 bytes.
2. Documents with the same set are one class from here on, so copies never meet as pairs.
3. Classes that share a band are compared by counting equal bit pairs. What is similar enough, with
   a margin for the estimate's error, is joined into groups that hold every possible link.
4. Each group counts the shingles its members share and keeps the links that reach the threshold. Members
   of a large group first meet a few of it, which joins near copies. Those that stay outside the group's
   largest component then meet all others, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.components import connected, deal, meet, outside_largest
from cardiolens.llm.scan import LOWER, distinct_pairs, mix, randoms, ranges, rolling_hash, slices, text_bytes, words
from cardiolens.sources.tables import materialise

SHINGLE = 5
PERCENT = 75
BANDS = 32
ROWS = 4
BITS = 2
#: Standard errors that an estimate may fall short of the threshold before a pair is given up.
MARGIN = 4.5
BLOCK = 1_000
#: Blocks are this many times as large as the set of members that all others of a large group meet first.
GUESTS = 10
BUCKET_BLOCK = 20_000
PART_ROWS = 200_000
PART_TEXTS = 1_000


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's begin (one more entry than texts).

    Words are lower-cased (A-Z) and stand between ASCII white space. A text of fewer words than a
    shingle is one shingle; one without words has none.
    """
    data, start = text_bytes(texts)
    found = words(LOWER[data], start)
    n = np.diff(found.first)
    full = rolling_hash(found.hash, shingle)
    owner, value = [], []
    for length in range(1, shingle + 1):
        own = np.flatnonzero(n == length if length < shingle else n >= length)
        hashes = full if length == shingle else rolling_hash(found.hash, length)
        count = n[own] - length + 1
        owner.append(np.repeat(own, count))
        value.append(mix(hashes[ranges(found.first[own], count)] + np.uint64(length)))
    owner, value = distinct_pairs(np.concatenate(owner), np.concatenate(value))
    return value, np.searchsorted(owner, np.arange(len(texts) + 1))


def signatures(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, band keys and packed low bits of the minima."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _sign_batch(part, shingle)

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits binary")


def _sign_batch(batch: pa.RecordBatch, shingle: int) -> pa.RecordBatch:
    value, first = shingle_sets(batch["text"], shingle)
    filled = np.flatnonzero(np.diff(first))
    least = np.zeros((BANDS * ROWS, len(batch)), np.uint64)
    sums = np.zeros((2, len(batch)), np.uint64)
    if len(filled):
        for row, factor in enumerate(randoms(BANDS * ROWS)):
            least[row, filled] = np.minimum.reduceat(value * factor, first[filled])
        for k in range(2):
            sums[k, filled] = np.add.reduceat(mix(value + np.uint64(k + 1)), first[filled])
    band = np.zeros((len(batch), BANDS), np.uint64)
    for k in range(ROWS):
        band = mix(band + least[k::ROWS].T)
    band = mix(band + np.arange(BANDS, dtype=np.uint64))
    low = (mix(least) & np.uint64((1 << BITS) - 1)).T
    word = 64 // BITS
    packed = (low.reshape(len(batch), -1, word) << (np.arange(word, dtype=np.uint64) * np.uint64(BITS))).sum(2, dtype=np.uint64)
    some = np.diff(first) > 0
    return pa.RecordBatch.from_pydict({
        "doc_id": batch["doc_id"], "n_shingles": np.diff(first), "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
        "bands": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some * BANDS)]), pa.int32()),
                                          pa.array(band[some].ravel().view(np.int64))),
        "bits": pa.array([row.tobytes() for row in packed], pa.binary())})


def most_unequal(percent: int = PERCENT) -> int:
    """Unequal bit groups up to which a pair may still reach the threshold.

    Minima agree with probability J, and unequal ones still share their low bits once in 2^b.
    """
    n, chance = BANDS * ROWS, 0.5 ** BITS
    equal = chance + (1 - chance) * percent / 100
    return int(n * (1 - equal) + MARGIN * (n * equal * (1 - equal)) ** 0.5)


def _unequal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of two signatures' bit pairs differ."""
    x = a ^ b
    return np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(axis=-1, dtype=np.int64)


def similar_signatures(bits: np.ndarray, most: int) -> np.ndarray:
    """For each row, the first row of those it is linked to by pairs with at most ``most`` unequal bit pairs.

    Each row is compared only with rows that no link has reached yet, so a bucket of near copies
    takes little more than one comparison each.
    """
    head, rest = np.arange(len(bits)), np.arange(len(bits))
    while len(rest):
        start, rest = rest[0], rest[1:]
        reached = [start]
        while reached and len(rest):
            near = _unequal(bits[rest], bits[reached.pop()]) <= most
            head[rest[near]] = start
            reached.extend(rest[near])
            rest = rest[~near]
    return head


def _candidates(table: pa.Table, most: int) -> pa.Table:
    """Links between similar signatures within each cell."""
    cell, doc = table["cell"].to_numpy(), table["doc_id"].to_numpy()
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(doc), -1)
    order = np.lexsort((doc, cell))
    cell, doc, bits = cell[order], doc[order], bits[order]
    edge = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1))
    size = np.diff(edge)
    two = edge[:-1][size == 2]
    two = two[_unequal(bits[two], bits[two + 1]) <= most]
    a, b = [doc[two]], [doc[two + 1]]
    for begin, n in zip(edge[:-1][size > 2], size[size > 2]):
        head = similar_signatures(bits[begin:begin + n], most)
        linked = np.flatnonzero(head != np.arange(n))
        a.append(doc[begin + head[linked]])
        b.append(doc[begin + linked])
    a, b = distinct_pairs(np.concatenate(a), np.concatenate(b))
    return pa.table({"a": a, "b": b})


def shared_counts(value: np.ndarray, first: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many shingles every two sets share, by multiplying their membership matrix with itself."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    _, column, count = np.unique(value, return_inverse=True, return_counts=True)
    common = count > 1  # a shingle of one set adds nothing
    number = np.cumsum(common) - 1
    kept = common[column]
    owner, column = owner[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for begin in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [begin, begin + width])
        member = np.zeros((n, min(width, int(common.sum()) - begin)), np.float32)
        member[owner[a:b], column[a:b] - begin] = 1
        shared += member @ member.T
    return shared


def _confirmed(table: pa.Table, shingle: int, percent: int) -> pa.Table:
    """Links within each cell whose sets reach the threshold: each document and the first it leads to."""
    table = table.sort_by([("cell", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    cell, doc = table["cell"].to_numpy(), table["doc_id"].to_numpy()
    value, first = shingle_sets(table["text"].combine_chunks(), shingle)
    edge = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1))
    a, b = [], []
    for begin, end in zip(edge[:-1], edge[1:]):
        own = first[begin:end + 1]
        shared, size = shared_counts(value[own[0]:own[-1]], own - own[0]), np.diff(own)
        linked = np.stack([(100 + percent) * row.astype(np.int64) >= percent * (n + size) for n, row in zip(size, shared)])
        np.fill_diagonal(linked, True)
        head, before = np.arange(end - begin), None
        while before is None or (head != before).any():
            before, head = head, np.where(linked, head, end).min(axis=1)
        moved = np.flatnonzero(head != np.arange(end - begin))
        a.append(doc[begin + head[moved]])
        b.append(doc[begin + moved])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by shingle sets whose overlap is at least ``percent`` of their union.

    Takes doc_id and text; returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to, itself included. A text without words, or null, is linked with nothing. A row without a
    doc_id has no component. Rows that repeat a doc_id must repeat its text and count as one document.
    """
    signed = materialise(signatures(docs, shingle), "signatures")
    sets = ["set_a", "set_b", "n_shingles"]
    # Written first, so that the join below may split the documents of a class among tasks.
    classes = materialise(signed.filter("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("head")), "heads")
    member = materialise(signed.select("doc_id", *sets).join(classes, sets, "left").select("doc_id", "n_shingles", "head"), "classes")
    heads = signed.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    most = most_unequal(percent)

    def candidates(part: pa.Table) -> pa.Table:
        return _candidates(part, most)

    def confirmed(part: pa.Table) -> pa.Table:
        return _confirmed(part, shingle, percent)

    buckets = deal(heads.select("doc_id", "bits", F.explode("bands").alias("band")), "band", "doc_id", BUCKET_BLOCK,
                   1 + signed.count() * BANDS // PART_ROWS)
    possible = connected(buckets.select("doc_id", "bits", "cell", "part").groupBy("part").applyInArrow(candidates, "a long, b long"))
    possible = materialise(possible, "groups")
    possible = possible.withColumnRenamed("component", "together")
    parts = 1 + possible.count() // PART_TEXTS

    def links(members: DataFrame, guests: DataFrame) -> DataFrame:
        texts = meet(members, guests, BLOCK, parts).withColumnRenamed("id", "doc_id").join(
            docs.select("doc_id", "text").dropDuplicates(["doc_id"]), "doc_id")
        return texts.groupBy("part").applyInArrow(confirmed, "a long, b long")

    large = possible.join(possible.groupBy("together").count().filter(F.col("count") > BLOCK), "together")
    one_in = F.ceil(F.col("count") * GUESTS / BLOCK)
    found = connected(links(possible, large.filter(F.pmod(F.xxhash64("id", F.lit(2)), one_in) == 0)))
    apart = materialise(outside_largest(large.select("id", "together"), found), "apart")
    if not apart.isEmpty():
        unsettled = possible.join(apart.select("together").distinct(), "together", "left_semi")
        found = connected(found.select(F.col("component").alias("a"), F.col("id").alias("b")).unionAll(links(unsettled, apart)))
    found = found.withColumnRenamed("id", "head")
    return member.join(found, "head", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "head", "doc_id")).alias("component_id"))
