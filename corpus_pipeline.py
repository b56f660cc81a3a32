"""Clean a corpus step by step: each stage takes the documents its predecessor kept and returns those it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offsetvault.llm.decontamination import remove_contaminated
from offsetvault.llm.language_id import keep_known_languages
from offsetvault.llm.line_dedup import drop_repeated_lines
from offsetvault.llm.near_duplicates import keep_one_of_each
from offsetvault.llm.packing import pack_documents
from offsetvault.llm.text import stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in no known language go."""
    return keep_known_languages(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that many documents share stay in one of them."""
    return drop_repeated_lines(docs).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return keep_one_of_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with passages of the benchmark go."""
    return remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("line dedup", shared_lines),
    ("near-duplicate join", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each one's result written and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
