"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.session import run_folder
from quarry.sources.sinks import read_back


def written(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back.

    Later jobs start from the files, so a lost executor costs no earlier work.
    """
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", codec).parquet(path)
    return read_back(spark, path, df)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like :func:`written` for tables that nothing reads after the block; their files are deleted then."""
    folder = run_folder(spark, "passing")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return read_back(spark, f"{folder}/{name}", df)

    try:
        yield write
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
