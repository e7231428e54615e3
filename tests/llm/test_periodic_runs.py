import itertools
import random
import re

import numpy as np
import pytest

from cardiolens.llm.periodic_runs import find_runs, remove_periodic_runs
from tests.llm.made_texts import odd_corpus


def runs_by_hand(words, least=12):
    best = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period):
                best.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in best.items())


def found(symbols, least):
    runs = find_runs(np.array(symbols, np.int64), least)
    return list(zip(runs.start.tolist(), runs.length.tolist(), runs.period.tolist()))


@pytest.mark.parametrize("least", [2, 3, 5, 12])
def test_runs_of_all_short_texts(least):
    for n in range(10):
        for symbols in itertools.product([0, 1], repeat=n):
            assert found(symbols, least) == runs_by_hand(symbols, least)


def test_runs_of_nested_loops():
    """Loops within loops, cut off anywhere, between random words."""
    rng = random.Random(5)
    for _ in range(600):
        letters = range(rng.choice([2, 3, 9]))
        inner = rng.choices(letters, k=rng.randint(1, 4)) * 20
        loop = (inner[:rng.randint(1, 30)] + rng.choices(letters, k=30))[:rng.randint(1, 40)] * 6
        symbols = rng.choices(letters, k=rng.randint(0, 20)) + loop[:rng.randint(0, 200)] + rng.choices(letters, k=rng.randint(0, 20))
        for least in (2, 12, 30):
            assert found(symbols, least) == runs_by_hand(symbols, least)


def test_texts_match_brute_force(spark):
    rows = odd_corpus()
    loop = "again and again we say the same thing and then "  # made up for the test
    rows += [(9000, loop * 5), (9001, loop * 5), (9001, loop * 5), (None, "x " * 12), (9002, "y\t" * 11), (9003, "a b " * 3000)]
    docs = spark.createDataFrame([(d, t, "own", 7) for d, t in rows], "doc_id long, text string, note string, runs int")
    got = remove_periodic_runs(docs, carry=["doc_id", "note", "runs"])
    assert got.columns == ["doc_id", "note", "text", "n_words", "n_removed", "runs"]
    want = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_hand(words) if len(words) < 10_000 else []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc, "own", len(words), len(gone), runs, [w for i, w in enumerate(words) if i not in gone]))
    result = [(r.doc_id, r.note, r.n_words, r.n_removed, [tuple(x) for x in r.runs], re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
              for r in got.collect()]
    assert sorted(result, key=repr) == sorted(want, key=repr)
    assert any(runs for *_, runs, _ in want)


def test_empty_table(spark):
    assert remove_periodic_runs(spark.createDataFrame([], "doc_id long, text string"), carry=["doc_id"]).count() == 0
