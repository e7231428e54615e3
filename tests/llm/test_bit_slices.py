import math
import random

import pyarrow as pa

from cardiolens.llm import bit_slices
from cardiolens.llm.bit_slices import top_inner_products

SCHEMA = "vec_id long, embedding array<float>"


def best_by_hand(spark, rows, asked, k=5):
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in spark.createDataFrame(rows, SCHEMA).collect()
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q in {i for i, _ in rows} & set(asked):
        own = next(v for i, v in rows if i == q)
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in rows if i != q and len(v) == len(own))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def vectors(seed=0, n=300):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(9)]) for i in range(n)]
    rows += [(n + i, rows[3][1]) for i in range(12)]  # ties
    return rows + [(900, None), (901, []), (902, [1.0, None] * 4 + [0.0]), (903, [math.nan] * 9), (904, [math.inf] * 9),
                   (None, rows[0][1]), (905, [0.0] * 9), (910, [1.0, 2.0]), (911, [-3.0, 2.5])]


def search(spark, rows, asked):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in top_inner_products(table, table.filter(table.vec_id.isin(asked))).collect())


def test_results_match_brute_force(spark):
    rows, asked = vectors(), [0, 3, 50, 301, 900, 904, 905, 910]
    assert search(spark, rows, asked) == best_by_hand(spark, rows, asked)


def test_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(bit_slices, "ROW_BLOCK", 70)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows, asked = vectors(1), [0, 3, 50, 100, 150, 200, 250, 301]
    try:
        assert search(spark, rows, asked) == best_by_hand(spark, rows, asked)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_each_vector_is_indexed_once(monkeypatch):
    built = []

    class Counted(bit_slices.BitSlices):
        def __init__(self, rows):
            built.append(len(rows))
            super().__init__(rows)

    monkeypatch.setattr(bit_slices, "BitSlices", Counted)
    table = pa.table({"vec_id": [1, 2, 3, *range(50)], "embedding": [[0.5, 1.0]] * 53, "dims": [2] * 53, "asks": [False] * 3 + [True] * 50})
    found = list(bit_slices._search_block(iter(table.to_batches(max_chunksize=2)), 1, 256))
    assert built == [3] and sum(map(len, found)) == 50


def test_few_or_no_rows(spark):
    assert search(spark, [], [1]) == []
    assert search(spark, [(1, [1.0])], [1]) == []
    assert search(spark, [(1, [1.0]), (2, [0.5])], [1]) == [(1, 1, 2, 256 * 128)]
