import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardiolens.llm.packing import best_fit_decreasing, fewest_sequences, pack, read_tokenizer, token_pieces
from cardiolens.llm.tokens import word_encoder
from tests.llm.made_texts import odd_corpus

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_plain_tokenizer(tokenizer_json):
    rng = random.Random(0)
    marks = [" ", "  ", "\n", "\t", " ", " ", "\u0085", "'s", "don't", "é", "à la", "ß", "漢字", "12", "...", "<|endoftext|>", "a", "The", "\r\n", "’"]
    texts = [None, ""] + ["".join(rng.choices(marks, k=rng.randint(1, 30))) for _ in range(2000)] + [t for _, t in odd_corpus()]
    ids, start = word_encoder(tokenizer_json).encode(pa.array(texts, pa.string()))
    plain = Tokenizer.from_str(tokenizer_json)
    for i, text in enumerate(texts):
        assert ids[start[i]:start[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_pieces_rebuild_every_document_and_fill_sequences_without_gaps(spark, tokenizer_json):
    rows = odd_corpus()
    pieces = token_pieces(spark.createDataFrame(rows, DOCS), tokenizer_json, capacity=64, keep_ids=True)
    packed = pack(pieces, capacity=64, group_pieces=150).collect()
    plain = Tokenizer.from_str(tokenizer_json)
    for doc, text in rows:
        own = sorted((r for r in packed if r.doc_id == doc), key=lambda r: r.piece)
        want = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(r.ids for r in own) == want.tobytes()
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 64 for r in own[1:])
        assert all(r.start * 4 == sum(len(p.ids) for p in own[:r.piece]) and r.ids_crc32 == zlib.crc32(r.ids) for r in own)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= fewest_sequences(np.array([r.length for r in packed]), 64) + 3


def test_no_documents(spark, tokenizer_json):
    assert pack(token_pieces(spark.createDataFrame([], DOCS), tokenizer_json)).collect() == []


def test_bound_never_exceeds_what_packing_needs_and_sees_more_than_the_sum():
    rng = np.random.default_rng(1)
    for _ in range(300):
        lengths = np.sort(rng.integers(1, 101, rng.integers(1, 60)))[::-1]
        assert fewest_sequences(lengths, 100) <= best_fit_decreasing(lengths, 100)[0].max() + 1
    assert fewest_sequences(np.full(9, 51), 100) == 9
    assert fewest_sequences(np.full(9, 34), 100) == 5


def test_groups_above_their_bound_exchange_until_it_no_longer_helps(spark):
    """Made-up lengths that fill sequences only in pairs: each small group misses some partners."""
    rng = random.Random(6)
    lengths = [n for _ in range(300) for a in [rng.randint(10, 50)] for n in (a, 100 - a)]
    rng.shuffle(lengths)
    rows = [(i, 0, n) for i, n in enumerate(lengths)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), capacity=100, group_pieces=60).collect()
    load = {}
    for r in packed:
        load[r.sequence_id] = load.get(r.sequence_id, 0) + r.length
    assert sorted((r.doc_id, r.length) for r in packed) == [(i, n) for i, _, n in rows] and max(load.values()) <= 100
    alone = sum(best_fit_decreasing(np.sort(lengths[i:i + 60])[::-1], 100)[0].max() + 1 for i in range(0, 600, 60))
    assert 300 <= len(load) < alone


def test_columns_named_like_those_of_the_work(spark):
    names = ["bin", "stays", "packed_in", "other_0", "with.dot", "offset", "sequence_id"]
    rows = spark.createDataFrame([(i, 0, 40, *["x"] * 7) for i in range(4)], f"doc_id long, piece int, length long, {', '.join(f'`{c}` string' for c in names)}")
    packed = pack(rows, capacity=100)
    assert packed.columns == ["doc_id", "piece", "length", *names[:5], "sequence_id", "offset"]
    assert sorted(r.offset for r in packed.collect()) == [0, 0, 40, 40] and all(r["bin"] == "x" for r in packed.collect())
