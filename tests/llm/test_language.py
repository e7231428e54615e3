import random

from cardiolens.llm.language import fit_identifier, identify
from tests.llm.made_texts import prose

SCHEMA = "doc_id long, text string, lang string"


def labelled(seed=0, each=60):
    """Three made-up languages that share most letters."""
    rng = random.Random(seed)
    letters = {"xa": "aeioulmnr", "xb": "aeioukpts", "xc": "éàüoulmts"}
    return [(i, " ".join(prose(rng, rng.choice([8, 30, 200]), letters[lang])), lang)
            for i, lang in enumerate(["xa", "xb", "xc"] * each)]


def test_held_out_texts_are_told_apart(spark):
    identifier = fit_identifier(spark.createDataFrame(labelled(), SCHEMA))
    fresh = labelled(1)
    found = identify(spark.createDataFrame(fresh, SCHEMA), identifier).collect()
    right = sum(r.lang_pred == lang for r, (_, _, lang) in zip(sorted(found, key=lambda r: r.doc_id), fresh))
    assert right >= 0.97 * len(fresh)
    assert all(0 <= r.score <= 1 for r in found) and not any(r.rejected for r in found)


def test_texts_of_no_language(spark):
    identifier = fit_identifier(spark.createDataFrame(labelled() + [(900, None, "xa"), (901, "amo", None)], SCHEMA))
    odd = [(1, None, "xa"), (2, "", None), (3, "12 % \n 3", None), (4, "zqxj wvzq jxqz " * 40, None), (5, "漢字", None),
           (6, "amo leno rumi", "xb"), (6, "amo leno rumi", "xb"), (None, "Amo LENO rumi " * 2000, None)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, score string")
    found = {(r.doc_id, r.lang_pred, r.rejected) for r in identify(docs, identifier).collect()}
    assert found >= {(1, "und", True), (2, "und", True), (3, "und", True), (6, "xa", False), (None, "xa", False)}
    assert {rejected for doc, _, rejected in found if doc == 4} == {True}


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text", None)], SCHEMA)
    assert [r.lang_pred for r in identify(docs, fit_identifier(docs)).collect()] == ["und"]
    assert identify(docs.limit(0), fit_identifier(spark.createDataFrame(labelled(), SCHEMA))).collect() == []
