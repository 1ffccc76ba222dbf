"""The corpus operators applied to whole tables, with digests of their results.

Every function takes the session and the folder of the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.llm import (
    alignment,
    collocations,
    decontamination,
    extraction,
    licences,
    mixing,
    quality,
    simhash,
    token_files,
    topk,
    toxicity,
    urls,
)
from regsnap.llm.common import fold, stored
from regsnap.sources.tables import read_table

TOXIC_FROM = 0.5
GOOD_FROM = 0.7
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth embedding, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", topk.scaled("embedding").alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by rule or by the URL model."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence, if it is one, and the licence notices in it."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def toxicity_grammar(spark: SparkSession, tables_dir: str) -> toxicity.Grammar:
    """The grammar learned from the labelled documents that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return toxicity.learn_grammar(read_table(spark, tables_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; documents whose id falls in fold 0 of 5 are held out from learning."""
    scored = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), toxicity_grammar(spark, tables_dir))
    return scored.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "n_clauses",
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; documents whose id falls in fold 2 of 4 are held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    return quality.score_quality(documents, quality.learn_quality(documents, labels)).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words and items in common with the benchmark, over windows of ten words."""
    found = decontamination.find_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")
    )
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string"))))
    items = F.coalesce(F.array_compact(items), F.array().cast("array<string>"))
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        "n_words",
        decontamination.hit_words(F.col("passages")).alias("n_hit"),
        items.alias("items"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files written of all documents."""
    return token_files.token_corpus(read_table(spark, tables_dir, "documents"), tokenizer_path())


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document: tokens, common cuts, and how usual its links are in the corpus."""
    aligned = alignment.align_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    digested = aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("n_groups", F.col("n_links"))
    return alignment.link_counts(stored(digested, "aligned-tokens")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text, by a model learned from the library's labelled pages."""
    extractor = extraction.learn_extractor(extraction.labelled_pages())
    return extraction.extract_text(read_table(spark, tables_dir, "pages"), extractor).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
