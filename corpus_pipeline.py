"""From raw documents to a training corpus, in five stages.

Each stage works on the documents its predecessor kept and writes its result before the
next one starts, so a stage can be inspected or run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import bpe, decontaminate, exact_dedup, language, near_duplicates
from rivulet.llm.common import stored
from rivulet.llm.pretokens import tokenizer_json
from rivulet.session import read_export


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents with the language of their text; those without one go."""
    return language.label_by_language(docs)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts, keep the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts sharing four fifths of their five-word shingles, keep the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_export(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return bpe.token_ids(docs, tokenizer_json())


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", keep_one_of_equal_texts),
    ("near_duplicates", keep_one_of_similar_texts),
    ("benchmark", drop_benchmark_text),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns (doc_id, ids)."""
    docs = read_export(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
