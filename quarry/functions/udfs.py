"""The Python extension surface: scalar, map-returning and registered UDFs,
batch maps, and SQL-defined scalar and table functions.

Python runs outside generated code, so every job in this library uses
built-in expressions; these helpers exist for callers who bring their own
logic. All Python UDFs here are Arrow-batched (vectorised transfer), never
pickled row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scalar_udf(fn: Callable, return_type: T.DataType | str = T.StringType()):
    """A Python function as a column expression, Arrow-batched."""
    return F.udf(fn, return_type, useArrow=True)


def pandas_udf(fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str):
    """A vectorised function over pandas Series batches."""
    return F.pandas_udf(fn, return_type)


def map_udf(fn: Callable[[str], dict[str, str] | None]):
    """A Python function returning a string-to-string map, Arrow-batched."""
    return F.udf(fn, T.MapType(T.StringType(), T.StringType()), useArrow=True)


def register_udf(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType | str):
    """Make a Python function callable from SQL as ``name(...)``."""
    return spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType) -> DataFrame:
    """Apply ``fn`` lazily to every Arrow batch of ``df``; rows never leave their partition."""
    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            yield fn(pdf)
    return df.mapInPandas(batches, schema)


def sql_function(spark: SparkSession, name: str, args: str, returns: str, body: str) -> None:
    """Define a temporary scalar function in SQL: ``CREATE TEMPORARY FUNCTION name(args) RETURNS t RETURN body``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")


def table_function(spark: SparkSession, name: str, args: str, returns: str, query: str) -> None:
    """Define a temporary parameterised set-returning function over registered views."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS TABLE ({returns}) "
              f"RETURN {query}")


def epoch_ms_hour(ms: pd.Series) -> pd.Series:
    """UTC hour of epoch milliseconds, vectorised (the built-in path is ``hour(timestamp_millis(ts))``)."""
    return (ms // 3_600_000 % 24).astype("int32")
