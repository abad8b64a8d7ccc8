"""Cleaning a document table and packing it for training, one written stage after another.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages
but the last return documents with the columns of the table they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.llm import decontaminate, line_dedup, packing, simhash, toxicity
from viewbridge.session import work_dir
from viewbridge.sources.lake import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on ``labels`` finds toxic."""
    return toxicity.drop_toxic_documents(docs, read_table(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of lines that 10 or more documents share; every document stays."""
    return line_dedup.without_repeated_lines(docs, min_docs=10)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints (four-word shingles) are within four bits."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of ``benchmark``."""
    return decontaminate.drop_leaked_documents(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the tokens of all documents into 2,048-token sequences: one row per piece, with its ids and place."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_TOKENIZER)
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result stays in a folder of this run."""
    folder, docs = work_dir(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
