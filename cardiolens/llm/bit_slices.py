"""Exact top-k search by inner product over bit-sliced vectors.

Vectors are quantised to whole numbers. A block of rows stores each bit of each component as a bitmap
over its rows, so a query adds up the scores of all rows at once by bitmap arithmetic. The best rows
are then read off from the most significant bit of the score downward.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 5
SCALE = 256
ROW_BLOCK = 8_192


class BitSlices:
    """The bitmaps of a block of quantised vectors; rows keep their order."""

    def __init__(self, rows: np.ndarray):
        self.n, self.least = len(rows), rows.min(axis=0)
        above = rows - self.least
        self.bits = np.array([int(x).bit_length() for x in above.max(axis=0)], np.int64)
        padded = np.zeros((-(-self.n // 64) * 64, 1), np.uint8)
        maps = []
        for d, bits in enumerate(self.bits):
            for bit in range(bits):
                padded[:self.n, 0] = above[:, d] >> bit & 1
                maps.append(np.packbits(padded[:, 0], bitorder="little").view(np.uint64))
        self.width = len(padded) // 64
        maps = np.array(maps, np.uint64).reshape(-1, self.width)
        self.maps = np.concatenate([maps, ~maps])  # a negative factor adds the complement
        self.first = np.cumsum(self.bits) - self.bits
        self.everyone = np.packbits(np.arange(len(padded)) < self.n, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Inner products with all rows: their bits as bitmaps, lowest first, and a constant to add."""
        size, negative = np.abs(query), query < 0
        constant = int(query @ self.least) - int((size * ((1 << self.bits) - 1))[negative].sum())
        addends: dict[int, list[np.ndarray]] = {}
        for shift in range(int(size.max(initial=0)).bit_length()):
            for bit in range(int(self.bits.max(initial=0))):
                used = np.flatnonzero((size >> shift & 1 == 1) & (self.bits > bit))
                if len(used):
                    own = self.first[used] + bit + negative[used] * (len(self.maps) // 2)
                    addends.setdefault(shift + bit, []).append(self.maps[own])
        out = []
        while addends:
            weight = len(out)
            rows = np.concatenate(addends.pop(weight, [np.zeros((1, self.width), np.uint64)]))
            while len(rows) > 1:
                third = max(1, len(rows) // 3)
                a, b, rest = rows[:third], rows[third:2 * third], rows[2 * third:]
                c = rest[:third] if len(rows) > 2 else np.zeros_like(a)
                either = a ^ b
                addends.setdefault(weight + 1, []).append((a & b) | (c & either))
                rows = np.concatenate([either ^ c, rest[third:]])
            out.append(rows[0])
        return out, constant

    def top(self, query: np.ndarray, k: int, leave_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows but those left out, and their scores; of equal rows the first come first."""
        slices, constant = self.scores(query)
        maybe, sure = self.everyone.copy(), np.zeros_like(self.everyone)
        np.bitwise_and.at(maybe, leave_out // 64, ~(np.uint64(1) << (leave_out % 64).astype(np.uint64)))
        for bits in reversed(slices):
            higher = maybe & bits
            if np.bitwise_count(sure | higher).sum() <= k:
                sure, maybe = sure | higher, maybe & ~bits
            else:
                maybe = higher
        chosen = _places(sure)
        chosen = np.concatenate([chosen, _places(maybe)[:k - len(chosen)]])
        score = np.full(len(chosen), constant, np.int64)
        for weight, bits in enumerate(slices):
            score += (bits[chosen // 64] >> (chosen % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << weight
        return chosen, score


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _quantised(part: pa.RecordBatch, scale: int) -> np.ndarray:
    flat = part["embedding"].flatten().to_numpy().astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(part), -1)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Cut sorted batches where the number of components changes, or rows end and queries begin."""
    for batch in batches:
        dims, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("dims", "asks"))
        edge = np.flatnonzero((np.diff(dims) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
        for begin, end in zip([0, *edge], [*edge, len(batch)]):
            if end > begin:
                yield (int(dims[begin]), bool(asks[begin])), batch.slice(begin, end - begin)


def _search_block(batches: Iterator[pa.RecordBatch], k: int, scale: int) -> Iterator[pa.RecordBatch]:
    """The best rows of one block for every query.

    For each number of components the rows come first, sorted by vec_id, and are indexed once. The queries
    then pass by, a batch at a time.
    """
    ids, index, indexed = np.zeros(0, np.int64), None, None
    for (dims, asks), parts in groupby(_stretches(batches), itemgetter(0)):
        if not asks:
            held = [(part["vec_id"].to_numpy(), _quantised(part, scale)) for _, part in parts]
            ids, vectors = (np.concatenate(x) for x in zip(*held))
            index, indexed = BitSlices(vectors), dims
        elif dims == indexed:
            for _, part in parts:
                found = []
                for query, vector in zip(part["vec_id"].to_numpy(), _quantised(part, scale)):
                    best, score = index.top(vector, k, np.arange(*np.searchsorted(ids, [query, query + 1])))
                    found.append((np.full(len(best), query), ids[best], score))
                query, row, score = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": row, "score": score})


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have vec_id and embedding; components count as floor(scale * x), and scores must fit 64 bits.
    Returns query_id, rank (from 1), vec_id and score; equal scores rank by smaller vec_id, and fewer
    rows than ``k`` all appear. Rows with the query's own vec_id are left out. Rows without a vec_id,
    and vectors that are null, empty or hold a null or non-finite component, take no part; vectors are
    compared with those of their own length. A repeated row counts each time, a repeated query once.

    Each row goes to one block, whose task builds the bitmaps once and keeps nothing else. Queries stream
    past every block, and only each block's best rows go on.
    """
    whole = "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    rows, asked = (df.select("vec_id", "embedding", F.size("embedding").alias("dims")).filter(whole) for df in (vectors, queries))
    blocks = 1 + rows.count() // ROW_BLOCK

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_block(batches, k, scale)

    indexed = rows.select("*", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    asking = asked.dropDuplicates(["vec_id"]).select(
        "*", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    best = (indexed.unionByName(asking).repartitionById(blocks, "block").sortWithinPartitions("dims", "asks", "vec_id")
            .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
