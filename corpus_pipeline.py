"""From raw documents to packed training windows.

Quality rules, language identification and near-duplicate removal each leave
out documents; packing turns the rest into windows of tokens. Every stage is
written as Parquet before the next one reads it, so a lost executor costs at
most the stage at hand.

A document whose text is null or empty fails the quality rules. Extra columns
of the documents are carried along up to packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from segmint.llm.language import keep_known_languages
from segmint.llm.packing import TOKENIZER_FILE, pack_documents, with_checksums
from segmint.llm.quality import keep_usual_texts
from segmint.llm.simhash import drop_near_duplicates
from segmint.sources.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that break the plain limits or are outliers of their language and source."""
    return keep_usual_texts(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are in none of the languages of the labelled ones."""
    return keep_known_languages(docs, labelled=docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training windows."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return with_checksums(pack_documents(docs.select("doc_id", "text"), tokenizer))


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name)
    return docs
