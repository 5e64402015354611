"""From raw documents to token files: five stages, each applied to all that the one before it kept.

``STAGES`` lists them in order. Each takes the session, the documents and the
folder of the input tables. All but the last return documents with unchanged
columns; the last returns place, length and checksum of each document's ids in
the token files. Columns of any other name pass through all of these. Stages can
be called alone. :func:`run` writes every stage's result as Parquet in the
shared folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import benchmark_leaks, language, mixing, near_duplicates, tables, token_files
from quarry.session import prepare
from quarry.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep documents whose language is clear. Null texts and those without letters have none."""
    prepare(spark)
    return language.known_language(docs)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep one document of each class of near duplicates, whether or not ids repeat. Texts without words have no duplicates."""
    prepare(spark)
    return near_duplicates.without_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep documents that hold no passage of the benchmark; an empty benchmark keeps all."""
    prepare(spark)
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(table_path(data, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights. A null source is one of its own."""
    prepare(spark)
    return mixing.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Write the token files and return what they hold. Repeated documents follow each other there."""
    prepare(spark)
    return token_files.token_digests(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", join_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = prepare(spark).read.parquet(table_path(data, "documents"))
    for name, stage in STAGES:
        docs = tables.written(stage(spark, docs, data), name.replace(" ", "_"))
    return docs
