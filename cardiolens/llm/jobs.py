"""One function (spark, folder) -> DataFrame per training-data job over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm import (bit_slices, fm_index, html_text, language, minhash, packing, periodic_runs, suffix_arrays,
                            suffix_trees, url_rules)
from cardiolens.sources.tables import read_table

# Which sites and which of their language sections to take: (host, path, verdict).
SITE_RULES = """VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
                       ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)"""


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, placed in as few 2048-token training sequences as possible.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(packing.token_pieces(read_table(spark, folder, "documents"), tokenizer))


def strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes that occur earlier are cut."""
    cut = suffix_arrays.remove_repeated_strings(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x.stop - x.start)
                      .alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 13 words from earlier documents are cut."""
    cut = suffix_trees.remove_repeated_passages(read_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = fm_index.remove_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one kept."""
    found = minhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows of highest inner product for every fiftieth embedding, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return bit_slices.top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    identifier = language.fit_identifier(docs.filter(~held_out))
    return language.identify(docs, identifier).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_table(spark, folder, "pages")
    texts = html_text.extract_main_text(pages, html_text.fit_judge(pages))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def loops_removed(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document, its longest one, and what is left once runs are cut to one period."""
    cut = periodic_runs.remove_periodic_runs(docs, carry=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    length, start, period = longest.length, -longest.start, -longest.period
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    runs = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
                      period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                      F.sha2(runs.cast("binary"), 256).alias("runs_sha256"),
                      F.sha2(words.cast("binary"), 256).alias("collapsed_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the site rules take or refuse the url of each page, and by which rule."""
    rules = spark.sql(f"SELECT * FROM {SITE_RULES}")
    return url_rules.filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
