"""Prepare a document table for training, stage by stage.

Each stage reads what the one before wrote and returns documents with their
columns unchanged; the last returns the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sketchgrade.llm import decontaminate, language, line_dedup, mixture, simhash
from sketchgrade.session import scratch_path
from sketchgrade.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language of the collection."""
    models = language.fit_languages(docs)
    found = docs.withColumn("_found", language.identify("text", models))
    return found.where("not _found.rejected").drop("_found")


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has."""
    return line_dedup.remove_repeated_lines(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, max_bits=2, shingle_words=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark text."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Which document comes when in training, and how many of its words."""
    return mixture.training_order(mixture.mix_sources(docs))


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", unique_lines),
    ("near-duplicate removal", unique_documents),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
