"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  All but the last return the columns of
the ``documents`` table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm.language_id import keep_known_languages
from leadtime.llm.line_dedup import dedup_lines
from leadtime.llm.ngram_join import keep_one_of_each_class
from leadtime.llm.packing import pack_documents
from leadtime.llm.quality_rules import keep_good_documents
from leadtime.llm.text import read_table, word_chars
from leadtime.llm.word_tokens import read_word_tokenizer
from leadtime.session import store_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or all boilerplate, and boilerplate lines of the others."""
    return keep_good_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def language_identification(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the corpus has labels for."""
    return keep_known_languages(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that ten or more documents share only where they come first.

    Documents left without a word go: all they said stands in earlier documents.
    """
    left = dedup_lines(docs, min_documents=10, keep_first=True).where(word_chars(F.col("text")) > 0)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_class(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences with the documents that are left."""
    return pack_documents(docs, read_word_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_identification),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next stage."""
    folder = f"{store_root(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
