"""Web-server access-log analysis: schema on read, rejects, top hosts and endpoints.

Parsing is a projection of built-in regular-expression functions, so it
runs inside generated code with no Python. Hosts are heavily skewed; the
per-host counts combine map-side before the shuffle, and the top-k step
keeps only k rows per task before merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.weblog import access_log_columns, is_access_log_line
from quarry.session import prepare
from quarry.sources.sinks import read_back, write_all
from quarry.sources.tables import read_table, spread
from quarry.sources.versions import keeps_one_copy


def parse_access_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, rejected lines) of a one-column ``value`` DataFrame."""
    value = F.col("value")
    parsed = lines.where(is_access_log_line(value)).select(*access_log_columns(value))
    rejected = lines.where(~F.coalesce(is_access_log_line(value), F.lit(False))).select("value")
    return parsed, rejected


@keeps_one_copy
def access_log_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed access-log rows; lines that do not parse go unchanged to a reject table."""
    prepare(spark)
    parsed, rejected = parse_access_log(spread(read_table(spark, root, "access_log")))
    write_all([(rejected, f"{out}/rejected"), (parsed, f"{out}/parsed")])
    return read_back(spark, f"{out}/parsed", parsed)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_access_log(spread(read_table(spark, root, "access_log")))[0]


def top_hosts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The hosts with the most parsed requests, ties by host."""
    prepare(spark)
    return (_parsed(spark, root).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
            .orderBy(F.col("requests").desc(), F.col("host").asc()).limit(k))


def top_endpoints(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The endpoints with the most parsed requests, ties by endpoint."""
    prepare(spark)
    return (_parsed(spark, root).groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
            .orderBy(F.col("requests").desc(), F.col("endpoint").asc()).limit(k))


def largest_responses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` largest responses by numeric size, repeats kept."""
    prepare(spark)
    return (_parsed(spark, root).where(F.col("content_size").isNotNull())
            .select("endpoint", "content_size")
            .orderBy(F.col("content_size").desc(), F.col("endpoint").asc()).limit(k))
