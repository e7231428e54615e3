"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns them, with the same columns, less
what it removes; the last one returns the token pieces with their places in the training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm import fm_index, language, minhash, packing, suffix_trees
from cardiolens.sources.tables import materialise, read_table


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id and text, and all other columns in ``rest``, so that no operator's column can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*(others or [F.lit(None).alias("nothing")])).alias("rest"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again; a column ``n_chars`` follows the text."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return packed.select(*(own.get(c, F.col("rest").getField(c)).alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that belong to none of the languages that the documents' labels name.  Without any label
    there is nothing to tell languages by, and only texts without a letter go."""
    identifier = language.fit_identifier(docs)
    if identifier is None:
        return docs.filter(F.regexp_like("text", F.lit(r"\p{L}")))
    judged = language.identify(_packed(docs), identifier, carry=["text", "rest"])
    return _unpacked(judged.filter("NOT rejected"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest doc_id in each group of near copies, and all others outside groups.  Of
    rows that repeat a doc_id, one stays."""
    copies = minhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionAll(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    cut = suffix_trees.remove_repeated_passages(_packed(docs), carry=["rest"])
    return _unpacked(cut.filter("n_removed = 0 OR n_removed < n_words"), docs.columns)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items; a document of which nothing is left goes."""
    cut = fm_index.remove_benchmark_text(_packed(docs), read_table(spark, folder, "benchmark"), carry=["rest"])
    return _unpacked(cut.filter("n_hit = 0 OR n_hit < n_words"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's token pieces in training sequences."""
    tokenizer = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_text", cut_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder, writing each stage's result for the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
