"""Queries over the corpus tables. Each reads its table whole, applies one
operator with production settings and returns a row per document, page or pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import decontaminate, importance, language, lines, mixing, personal, simhash, sketches, tokens, wrappers


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    mixed = mixing.mix_sources(corpus_table(spark, root, "documents"), weights=(3, 1, 2), share=1.5, max_passes=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with their edit distance."""
    return decontaminate.find_leaks(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def run_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(corpus_table(spark, root, "documents"), shingle=3, radius=3)


def run_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document, how many are dropped as repeats, and the digest of the rest."""
    docs = corpus_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.withColumn("n_lines", F.regexp_count("text", F.lit("\n")).cast("bigint") + 1)
    kept = lines.drop_repeated_lines(counted, min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", F.col("dropped_lines").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers in each document: counts by kind, the digest of those found as
    written, and the spans of all."""
    found = personal.with_identifiers(corpus_table(spark, root, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.col("identifiers")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in personal.KINDS],
        F.sha2(written(F.filter(spans, lambda s: ~s["disguised"])), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    return tokens.count_tokens(corpus_table(spark, root, "documents"), limit=512)


def run_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page and its length."""
    pages = wrappers.main_text(corpus_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def run_language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from four fifths of them."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    return language.identify_languages(docs).select("doc_id", "held_out", "lang_pred", "score")


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word runs, and which one stays."""
    return sketches.similar_documents(corpus_table(spark, root, "documents"), shingle=5, percent=85)


def run_target_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark."""
    return importance.importance_ranks(
        corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"), percent=25, min_words=20
    )
