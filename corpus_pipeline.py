"""From raw documents to encoded training text, in five stages.

Every stage takes the documents that the one before it kept, is written as
Parquet and read back, so that a lost executor or a stopped run never costs
more than the stage at hand.  All stages but the last return the columns of
their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.decontamination import benchmark_leaks
from erpflow.llm.language_id import identify_languages, labelled_rows, train_language_models
from erpflow.llm.line_frequency import drop_boilerplate_lines
from erpflow.llm.near_duplicates import near_duplicate_groups
from erpflow.llm.pieces import default_vocabulary, encode_texts
from erpflow.llm.tables import stored


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose id is among ``ids`` (left_semi) or not (left_anti)."""
    chosen = ids.select(F.col("doc_id").alias("__chosen"))
    return docs.join(chosen, docs["doc_id"] == F.col("__chosen"), how)


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no language model accepts."""
    found = identify_languages(docs, train_language_models(labelled_rows(docs)))
    return _only(docs, stored(found.where("not accepted").select("doc_id"), "rejected"), "left_anti")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that recur across a source; ``n_chars`` follows the text."""
    changed = drop_boilerplate_lines(docs)
    return changed.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _only(docs, stored(near_duplicate_groups(docs).where("not kept").select("doc_id"), "copies"), "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _only(docs, stored(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "leaks"), "left_anti")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Vocabulary pieces of every document left."""
    return encode_texts(docs, default_vocabulary())


STAGES = [
    ("language", in_known_language),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
