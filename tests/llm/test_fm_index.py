import random
import re

import numpy as np

from cardiolens.llm.fm_index import FMIndex, remove_benchmark_text
from tests.llm.made_texts import odd_corpus, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def hits_by_hand(docs, items, window=10):
    phrases = {}
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            phrases.setdefault(tuple(words[at:at + size]), set()).add(item)
    out = {}
    for doc, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        gone, found = [False] * len(words), set()
        for size in {len(p) for p in phrases}:
            for at in range(len(words) - size + 1):
                if items_here := phrases.get(tuple(words[at:at + size])):
                    found |= items_here
                    gone[at:at + size] = [True] * size
        out[doc] = (len(words), sum(gone), sorted(found - {None}), [w for w, x in zip(words, gone) if not x])
    return out


def hits(spark, docs, items, **options):
    found = remove_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"), **options)
    return {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), WORD.findall((r.text or "").translate(LOWER))) for r in found.collect()}


def planted():
    """Documents that quote benchmark items in part, in capitals and with other punctuation."""
    rng = random.Random(5)
    items = [(i, " ".join(prose(rng, n))) for i, n in enumerate([1, 3, 9, 10, 11, 40, 60])]
    items[0] = (0, "uniqueword")
    items += [(20, None), (21, ""), (22, "?! ..."), (5, items[5][1]), (30, items[6][1]), (None, items[4][1])]
    docs = odd_corpus(6)
    for i, (_, text) in enumerate(items[:7]):
        words = text.split()
        docs += [(1000 + i, "before " + ", ".join(words).upper() + " after"), (2000 + i, " ".join(words[len(words) // 3:]) + " rest")]
    return docs, items


def test_hits_match_brute_force(spark):
    docs, items = planted()
    want = hits_by_hand(docs, items)
    assert sum(n > 0 for _, n, _, _ in want.values()) >= 10
    assert hits(spark, docs, items) == want


def test_benchmark_in_several_blocks_gives_the_same(spark):
    docs, items = planted()
    assert hits(spark, docs, items, block_bytes=300) == hits_by_hand(docs, items)


def test_empty_tables(spark):
    docs, items = planted()
    assert hits(spark, [], items) == {}
    assert all(n == 0 for _, n, _, _ in hits(spark, docs[:5], []).values())


def test_index_locates_every_occurrence():
    rng = np.random.default_rng(0)
    text = rng.integers(1, 5, 500)
    rows = np.array([[1, 2, 3], [4, 4, 4], [2, 2, 1], [9, 1, 1]])
    row, place = FMIndex(text).find(rows)
    want = {(r, i) for r in range(4) for i in range(498) if (text[i:i + 3] == rows[r]).all()}
    assert set(zip(row.tolist(), place.tolist())) == want and len(row) == len(want)
