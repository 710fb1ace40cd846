"""Prepare the documents table for training, one stage after another.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last one adds how often the mix takes each. An empty
table stays empty in every stage. Stages are stored between each other, so that a
failure repeats one stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import decontaminate, language, lines, mixing, simhash
from tallyho.sources.sinks import checkpoint_root, remove_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones are written in, and those
    without a letter, NULL and empty texts included."""
    return language.drop_foreign(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that repeat across documents, except in the last document, and
    documents that have no text left."""
    # numbered columns can't clash with those that the operator adds
    names = docs.columns
    numbered = docs.toDF(*[f"c{i}" for i in range(len(names))])
    key, text = (f"c{names.index(name)}" for name in ("doc_id", "text"))
    kept = lines.drop_repeated_lines(numbered, min_chars=40, min_docs=5, key=key, text=text)
    left = kept.where(F.col(text).rlike(r"\S")).select(*numbered.columns).toDF(*names)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id."""
    return simhash.keep_one_per_group(docs, shingle=3, radius=3)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weights, with the number of times in ``mix_copies``."""
    return mixing.take_mix(docs, weights=(3, 1, 2), share=1.5, max_passes=2.0)


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near_duplicates", distinct_documents),
    ("benchmarks", clean_of_benchmarks),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``. The result lies in the shared
    checkpoint folder; the tables between the stages are removed as soon as they are read."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            remove_folder(spark, before)
        before = f"{folder}/{name}"
    return docs
