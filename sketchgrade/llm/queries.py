"""The training-text jobs over a folder of tables, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchgrade.llm import (decontaminate, language, line_dedup, mixture, quality, ranking,
                             repeated_text, simhash, suffix_tree, toxicity)
from sketchgrade.session import checkpoint_root
from sketchgrade.sources.tables import read_table


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by the CRC-32 of its id; a null id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a suffix tree learnt from six sevenths of them."""
    checkpoint_root(spark)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    training = documents.where(~_held_out(7, 2))
    counts = suffix_tree.word_counts(training).checkpoint()
    tree = suffix_tree.grow(training, counts)
    return suffix_tree.score(documents, tree, counts).select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(tree.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.groups(read_table(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark texts, with the matching passages."""
    return decontaminate.benchmark_overlaps(read_table(spark, data_dir, "documents"),
                                            read_table(spark, data_dir, "benchmark")).drop("row")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels of four fifths of them."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~_held_out(5, 0)))
    return (documents.select("doc_id", _held_out(5, 0).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them."""
    documents = read_table(spark, data_dir, "documents")
    models = language.fit_languages(documents.where(~_held_out(5, 0)))
    return (documents.select("doc_id", _held_out(5, 0).alias("held_out"), language.identify("text", models).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document, and when."""
    return mixture.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good, and whether it passes."""
    return quality.rate_quality(read_table(spark, data_dir, "documents"),
                                read_table(spark, data_dir, "labels").where("quality = 1"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of documents that repeat an earlier line, exactly or nearly."""
    return line_dedup.repeated_lines(read_table(spark, data_dir, "documents")).drop("row")


def documents_for_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranking.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in strings of 400 bytes that occur more than once, and a digest of the rest."""
    cut = repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span.stop - span.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
