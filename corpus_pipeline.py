"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm import decontamination, language, mixing, queries, similarity_join
from chainlake.llm.row_keys import drop_rows, keep_rows
from chainlake.llm.workspace import Workspace
from chainlake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without any letter."""
    model = language.train(docs.where(F.col("doc_id").isNotNull() & ~language.held_out()))
    if model is None:  # no labelled text to learn from: nothing can be rejected on its language
        return docs
    return language.identify(docs, model, docs.columns).where(
        F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_rows(docs, similarity_join.similarity_components(docs).where("is_first"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_rows(docs, decontamination.contaminated_documents(docs, read_table(spark, data_dir, "benchmark")))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    mixed = mixing.mix(docs).where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return mixed.select(*docs.columns)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token shards; a row per document with its place in them."""
    return queries.token_table(docs)


STAGES = [
    ("language ID", known_language),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the result of the last."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(name.replace(" ", "-"), stage(spark, docs, data_dir))
    return docs
