"""Clean a corpus for training: five stages, each written before the next reads it.

``run(spark, data_dir)`` applies ``STAGES`` to the table ``documents``.  Every
stage but the last returns the columns of the table it was given, extra ones
unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.columns import apart
from orderflow.llm.decontamination import find_passages
from orderflow.llm.mixing import mix_sources, rotating_weights, word_count
from orderflow.llm.near_duplicates import keep_one_of_each
from orderflow.llm.secrets import find_secrets, mask_spans
from orderflow.llm.toxicity import score_toxicity, training_labels
from orderflow.session import load, written

TOXIC_FROM = 0.7
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def beside_extra_columns(stage: Stage) -> Stage:
    """The stage on a table whose extra columns can't clash with those that it adds."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        plain, restored = apart(docs, *COLUMNS)
        return restored(stage(spark, plain, data_dir))

    return run_stage


@beside_extra_columns
def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM``."""
    texts = load(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return score_toxicity(docs, training_labels(load(spark, data_dir, "labels")), texts).where(F.col("toxicity.score") < TOXIC_FROM).select(*docs.columns)


@beside_extra_columns
def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-identical ones: the one with the smallest id."""
    return keep_one_of_each(docs, "doc_id", "text")


@beside_extra_columns
def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return find_passages(docs, load(spark, data_dir, "benchmark")).where(F.col("passages.n_hit") == 0).select(*docs.columns)


@beside_extra_columns
def with_secrets_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with ``[SECRET]`` in place of each secret and lengths to match."""
    found = F.size("secret_spans") > 0
    text = F.when(found, mask_spans(F.col("text"), F.col("secret_spans"), "[SECRET]")).otherwise(F.col("text"))
    masked = find_secrets(docs).withColumn("text", text)
    return masked.withColumn("n_chars", F.when(found, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(*docs.columns)


@beside_extra_columns
def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents the training mix takes, with ``taken``: the words to read of each, repeats counted."""
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sized = docs.withColumn("size", word_count(F.col("text")))
    return mix_sources(sized, rotating_weights(sizes)).where("taken > 0")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("secrets", with_secrets_masked),
    ("source mix", mixed_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus after all stages."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
