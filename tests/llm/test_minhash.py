import re
from collections import Counter

from cardiolens.llm import minhash
from cardiolens.llm.components import meet
from cardiolens.llm.minhash import near_duplicates
from tests.llm.made_texts import odd_corpus

DOCS = "doc_id long, text string"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def groups_by_hand(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    head = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if head[b] < head[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    head[a], changed = head[b], True
    return {doc: (len(s), head[doc]) for doc, s in sets.items()}


def groups(spark, rows):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}


def test_groups_match_brute_force(spark):
    rows = odd_corpus()
    want = groups_by_hand(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 5
    assert groups(spark, rows) == want


def test_large_groups_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 4)
    monkeypatch.setattr(minhash, "BUCKET_BLOCK", 3)
    rows = odd_corpus(4)
    assert groups(spark, rows) == groups_by_hand(rows)


def test_no_task_holds_a_whole_large_group(spark, monkeypatch):
    for name, value in {"BLOCK": 20, "PART_TEXTS": 20, "BUCKET_BLOCK": 20, "PART_ROWS": 100}.items():
        monkeypatch.setattr(minhash, name, value)
    for name in ("_candidates", "_confirmed"):
        def few(part, *rest, work=getattr(minhash, name)):
            assert len(part) < 300
            return work(part, *rest)
        monkeypatch.setattr(minhash, name, few)
    text = " ".join(f"w{i}" for i in range(150))
    found = groups(spark, [(i, f"{text} end{i}") for i in range(400)])
    assert found == {i: (147, 0) for i in range(400)}


def test_members_travel_once_and_meet_every_guest(spark):
    members = spark.range(1000).selectExpr("id", "id % 2 * 7 AS together").unionAll(spark.range(1000, 1005).selectExpr("id", "9L"))
    guests = members.filter("id IN (3, 5, 8)")
    cells, times = {}, Counter()
    for r in meet(members, guests, 50, 4).collect():
        cells.setdefault(r.cell, set()).add(r.id)
        times[r.id] += 1
    assert {i for i, n in times.items() if n > 1} == {3, 5, 8} and len(times) == 1005
    assert max(map(len, cells.values())) < 100 and {*range(1000, 1005)} in cells.values()
    assert all(any({i, g} <= c for c in cells.values()) for g in (3, 5) for i in range(1, 1000, 2))


def test_chains_across_blocks_of_a_large_group_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 6)
    words = [f"w{i}" for i in range(400)]
    chains = [[c * 1000 + i, " ".join(words[3 * i:3 * i + 60] + [f"c{c}"] * 5)] for c in range(2) for i in range(60)]
    rows = [(doc * 7919 % 5003, text) for doc, text in chains]
    assert groups(spark, rows) == groups_by_hand(rows)


def test_null_ids_repeated_rows_and_other_columns(spark):
    rows = [(None, "a b c d e f", 1), (7, "a b c d e f", 2), (7, "a b c d e f", 2), (9, "A b c d e f", 3), (8, None, 4)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, head int")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [
        ("7", "7"), ("7", "7"), ("8", "8"), ("9", "7"), ("None", "None")]


def test_no_documents(spark):
    assert groups(spark, []) == {}
