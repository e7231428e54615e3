import random

from corpus_pipeline import STAGES, run
from tests.llm.made_texts import prose


def corpus(spark, folder):
    """Made-up documents in two languages: clean ones, copies, a shared passage, a quoted benchmark item, noise."""
    rng = random.Random(0)
    letters = {"xa": "aeioulmnr", "xb": "éàüokpts"}
    rows = [(i, " ".join(prose(rng, 120, letters[lang])), lang) for i, lang in enumerate(["xa", "xb"] * 40)]
    passage, item = " ".join(prose(rng, 60, letters["xa"])), " ".join(prose(rng, 30, letters["xa"]))
    rows += [(100, rows[0][1], "xa"), (101, rows[0][1] + " end", "xa"), (102, f"{rows[2][1][:300]} {passage} {' '.join(prose(rng, 99, 'aeiolm'))}", "xa"),
             (103, f"{' '.join(prose(rng, 99, 'aeiolm'))} {passage}", "xa"), (104, f"{' '.join(prose(rng, 99, 'aeiolm'))} {item}", "xa"),
             (105, "zqxj wvzq " * 50, None), (106, None, "xb"), (107, "", None)]
    docs = spark.createDataFrame([(*r, "web", 5, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, spans int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, passage, item


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    docs, passage, item = corpus(spark, tmp_path)
    clean, seen = set(range(80)), {}
    for name, stage in STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        seen[name] = {r.doc_id: r for r in docs.collect()}
        assert clean <= set(seen[name]), name
    assert set(seen["language"]) == clean | {100, 101, 102, 103, 104}
    assert set(seen["near_duplicates"]) == clean | {102, 103, 104}
    assert passage in seen["repeated_passages"][102].text and passage not in seen["repeated_passages"][103].text
    assert item not in seen["benchmark_text"][104].text
    assert all(r.n_chars == len(r.text) for r in seen["benchmark_text"].values())


def test_whole_run(spark, tmp_path):
    corpus(spark, tmp_path)
    packed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} >= set(range(80)) and all(r.offset + r.length <= 2048 for r in packed)


def test_repeated_rows_and_missing_labels(spark):
    """Made-up rows: a document delivered twice, and a corpus without any language label."""
    rng = random.Random(2)
    rows = [(i, " ".join(prose(rng, 30)), None) for i in range(6)]
    docs = spark.createDataFrame(rows + rows[:2] + [(9, "12 !", None), (None, rows[0][1] + " x y z", None)], "doc_id long, text string, lang string")
    stages = dict(STAGES)
    known = stages["language"](spark, docs, "")
    assert sorted(r.doc_id for r in known.collect() if r.doc_id is not None) == [0, 0, 1, 1, 2, 3, 4, 5]
    assert sorted(r.doc_id for r in stages["near_duplicates"](spark, known, "").collect() if r.doc_id is not None) == list(range(6))
