import collections
import random
import re

import pytest

from cardiolens.llm.spelling import build_filters, group_variants, last_forms
from tests.llm.made_texts import odd_corpus


def variants_by_hand(texts, least_length=7, least_count=2, ratio=10):
    counts = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    less = collections.defaultdict(set)  # words that are alike without one letter, or with another at one place
    for w in counts:
        for i in range(len(w)):
            less[w[:i] + w[i + 1:]].add(w)
            less[w[:i], w[i + 1:]].add(w)
    near = {w: set() for w in counts}
    for key, words in less.items():
        for w in words if isinstance(key, tuple) else words & set():
            near[w] |= words - {w}
        if isinstance(key, str) and key in counts:
            for w in words:
                near[w].add(key)
                near[key].add(w)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


def found(spark, texts, **options):
    rows = group_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, word int"), **options)
    assert rows.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted(map(tuple, rows.collect()))


def test_random_words_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(300):
        word = "".join(rng.choices("abé×ÿz", k=rng.choice([6, 7, 8, 9])))
        for _ in range(rng.randint(1, 4)):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "ÿ", word[i] + "b"]) + word[i + 1:]
            texts.append((word + rng.choice([" ", "1", "Ā"])) * rng.choice([1, 2, 25, 300]))
    want = variants_by_hand(texts)
    assert sum(w[1] is not None for w in want) > 20
    assert found(spark, texts) == want


def test_odd_texts(spark):
    texts = [t for _, t in odd_corpus()] + ["Established ESTABLISHED Établished établished " * 10, "establishd " * 2, "x" * 30_001, "x" * 30_000]
    assert found(spark, texts) == variants_by_hand(texts)


def test_forms_are_followed_to_the_last(spark):
    chain = [(f"w{i:02}", f"w{i + 1:02}") for i in range(18)]
    assert {tuple(r) for r in last_forms(spark.createDataFrame(chain, "word string, form string")).collect()} == {(w, "w18") for w, _ in chain}
    texts = ["letterin " * 2, "lettering " * 20, "letterings " * 200, "betterings " * 2000]
    assert {w: root for w, _, root, *_ in found(spark, texts)} == dict.fromkeys(["letterin", "lettering", "letterings", "betterings"], "betterings")


def test_small_filters_do_not_change_the_result(spark, monkeypatch):
    texts = ["neighbour " * 30, "neighbor " * 3, "neighbours " * 2, "unrelated " * 5]
    words = spark.createDataFrame([("neighbour",), ("unrelated",)], "word string")
    assert build_filters(words, most=1).blocks == {9: 1}
    monkeypatch.setattr("cardiolens.llm.spelling.build_filters", lambda w: build_filters(w, most=1))
    assert found(spark, texts) == variants_by_hand(texts)


def test_empty_table_and_wrong_ratio(spark):
    assert found(spark, []) == [] and found(spark, [None, "", "short"]) == []
    with pytest.raises(ValueError):
        found(spark, ["text"], ratio=1)
