"""Prepares a text corpus: drop junk, repeated lines, near-duplicates and benchmark leaks, then tokenize.

Every stage takes the documents that the one before kept.  ``run`` applies all
of them to the ``documents`` table of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, lines, quality, seeds, simhash
from shoplens.llm.rows import table
from shoplens.session import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and read like trusted text.

    NULL and empty texts fail.  Repeated rows are judged alike and all stay or go.
    """
    ratios = quality.fit_ratios(docs, table(spark, data_dir, "labels"))
    # Other columns step aside, so that none is taken for a figure of the rules.
    aside = [c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)]
    kept = quality.score_quality(docs.toDF(*aside), ratios).where("kept")
    return kept.select(*(F.col(f"`{name}`").alias(c) for name, c in zip(aside, docs.columns, strict=True)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has already; one left without any line stays, with an empty text."""
    cleaned = lines.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; documents without words form one group."""
    return simhash.keep_first_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return seeds.decontaminate(docs, table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    return bpe.token_digests(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result; what earlier stages keep is stored in the shared folder."""
    docs = table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, data_dir)
