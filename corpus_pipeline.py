"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.llm import decontamination, language, near_duplicates, packing, private_data
from tradelens.sources.sinks import write_and_reload

# A document stays if its language is at least this likely.
LEAST_SCORE = 0.5


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that fit no language that the labels name."""
    model = language.train(docs)
    return language.keep_identified(docs, model, language.least_fits(docs, model), LEAST_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates."""
    return near_duplicates.keep_first(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data in the texts; every document stays."""
    return private_data.redact(docs, private_data.train(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents as training sequences of token ids."""
    return packing.write_sequences(docs)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the documents of a folder; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reload(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
