import random
import re

import pytest

from cardiolens.llm.suffix_arrays import remove_repeated_strings
from cardiolens.llm.suffix_trees import remove_repeated_passages
from cardiolens.llm import repeats, suffix_arrays, suffix_trees
from tests.llm.made_texts import odd_corpus, prose

DOCS = "doc_id long, text string"


def strings_by_hand(rows, length=100):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            part = data[at:at + length]
            if part in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(part)
        runs = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))]
        out[doc] = (len(data), bytes(b for b, x in zip(data, gone) if not x), runs)
    return out


def passages_by_hand(rows, length=13):
    seen, out = {}, {}
    for doc, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - length + 1):
            if seen.setdefault(tuple(words[at:at + length]), doc) < doc:
                gone[at:at + length] = [True] * length
        out[doc] = (len(words), sum(gone), [w for w, x in zip(words, gone) if not x])
    return out


def strings(spark, rows):
    found = remove_repeated_strings(spark.createDataFrame(rows, DOCS)).collect()
    return {r.doc_id: (r.n_bytes, bytes(r.kept), [tuple(x) for x in r.removed]) for r in found}


def passages(spark, rows):
    found = remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    return {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in found}


def test_strings_match_brute_force(spark):
    rows = odd_corpus()
    got, want = strings(spark, rows), strings_by_hand(rows)
    assert any(runs for _, _, runs in want.values())
    assert got == want


def test_passages_match_brute_force(spark):
    rows = odd_corpus(2)
    got, want = passages(spark, rows), passages_by_hand(rows)
    assert any(n for _, n, _ in want.values())
    assert got == want


def test_crowded_phrases_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_STRETCHES", 3)
    rows = odd_corpus(3)
    assert strings(spark, rows) == strings_by_hand(rows)
    assert passages(spark, rows) == passages_by_hand(rows)


def test_no_task_gets_all_copies_of_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_STRETCHES", 20)
    for module, name in [(suffix_arrays, "previous_factors"), (suffix_trees, "deep_nodes")]:
        def few(table, length, work=getattr(module, name)):
            assert len(table) < 200
            return work(table, length)
        monkeypatch.setattr(module, name, few)
    rng = random.Random(0)
    passage = " ".join(prose(rng, 40))
    rows = [(i, f"{' '.join(prose(rng, 30))} {passage}") for i in range(400)]
    assert strings(spark, rows) == strings_by_hand(rows)
    assert passages(spark, rows) == passages_by_hand(rows)


def test_text_outside_removed_passages_keeps_its_white_space(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rows = [(1, passage), (2, f"first\n\n  line {passage}\nlast\t line ")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: passage, 2: "first\n\n  line last\t line "}


def test_null_ids_repeated_rows_and_other_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, 1), (3, text, 2), (3, text, 2), (1, text, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    cut = sorted(remove_repeated_passages(docs, carry=["spans"]).collect(), key=str)
    assert [(r.doc_id, r.spans, r.n_removed) for r in cut] == [(1, 3, 0), (3, 2, 30), (3, 2, 30), (None, 1, 0)]
    kept = sorted((str(r.doc_id), len(r.kept)) for r in remove_repeated_strings(docs).collect())
    assert kept == [("1", len(text)), ("3", 0), ("3", 0), ("None", len(text))]


@pytest.mark.parametrize("crowd", [1, 20_000])
@pytest.mark.parametrize("partitions", [1, 3])
def test_repeated_row_keeps_text_that_no_other_document_has(spark, monkeypatch, partitions, crowd):
    monkeypatch.setattr(repeats, "GROUP_STRETCHES", crowd)
    rng = random.Random(0)
    own, other = " ".join(prose(rng, 100)), " ".join(prose(rng, 100))
    rows = [(3, own + other[:150] + own[:150]), (5, other)]
    docs = spark.createDataFrame([rows[0], *rows], DOCS).repartition(partitions)
    found = [(r.doc_id, bytes(r.kept)) for r in remove_repeated_strings(docs).collect()]
    want = [(doc, kept) for doc, (_, kept, _) in strings_by_hand(rows).items()]
    assert sorted(found) == sorted([want[0], *want])


@pytest.mark.parametrize("remove", [remove_repeated_strings, remove_repeated_passages])
def test_no_documents(spark, remove):
    assert remove(spark.createDataFrame([], DOCS)).collect() == []
