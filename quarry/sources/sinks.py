"""Writing tables and reading them back.

Jobs that produce a table write it and return the table read back from
storage. The returned DataFrame then starts from the written files, so a
later action neither recomputes the job nor depends on a lost executor's
shuffle output, and generated ids keep the values that were stored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.files import existing_paths

# Partition folders into which one task writes side by side. An open file takes a few megabytes, so with
# many more of them a task would need more memory than for sorting its rows.
OPEN_FILES = 32


@contextmanager
def open_files(spark: SparkSession, count: int = OPEN_FILES) -> Iterator[None]:
    """Let tasks write into up to ``count`` partition folders side by side instead of sorting their rows first.

    A task that meets more folders sorts the rest of its rows.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, count)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = (), max_records_per_file: int | None = None,
                  dynamic_overwrite: bool = False) -> None:
    """Write ``df`` as Parquet, optionally partitioned, capped per file, or overwriting only its partitions."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read ``path`` with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def replace_table(spark: SparkSession, df: DataFrame, path: str,
                  partition_by: Sequence[str] = (), **options) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return it read back."""
    write_parquet(df, path, "overwrite", partition_by, **options)
    return read_back(spark, path, df)


def write_all(writes: Sequence[tuple[DataFrame, str]], parallel: int = 4) -> None:
    """Overwrite several independent Parquet outputs, submitted as concurrent jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(writes)))) as pool:
        list(pool.map(lambda w: write_parquet(w[0], w[1]), writes))


def replace_tables(spark: SparkSession, tables: dict[str, tuple[DataFrame, str]],
                   partition_by: dict[str, Sequence[str]] | None = None,
                   parallel: int = 4) -> dict[str, DataFrame]:
    """Overwrite several independent tables at once and return them read back.

    ``tables`` maps a name to (DataFrame, path). Each write is its own Spark
    job; submitting them together lets small writes share the cluster's
    cores instead of each waiting for the previous one to finish. The
    scheduler still runs every job's tasks in parallel as usual.
    """
    from concurrent.futures import ThreadPoolExecutor

    partition_by = partition_by or {}

    def one(item):
        name, (df, path) = item
        return name, replace_table(spark, df, path, partition_by.get(name, ()))

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        return dict(pool.map(one, tables.items()))


def cluster_for_write(df: DataFrame, keys: Sequence[str | Column], max_rows: int | None = None) -> DataFrame:
    """Cluster rows on partition ``keys`` before a partitioned write.

    Adaptive execution sizes the writer tasks: it splits a value that holds
    much of the data into as many tasks as its size asks for, and lets small
    values share one.

    With ``max_rows``, the cap on rows per file, rows that already lie close
    together stay where they are (:func:`lies_clustered`). That reads the keys
    once more, so it suits tables, not results of joins.
    """
    names = [k if isinstance(k, str) else f"_cluster_{i}" for i, k in enumerate(keys)]
    made = {n: k for n, k in zip(names, keys, strict=True) if not isinstance(k, str)}
    keyed = df.withColumns(made)
    if max_rows and lies_clustered(keyed, names, max_rows):
        return df
    return keyed.hint("rebalance", *[F.col(n) for n in names]).drop(*made)


def lies_clustered(df: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Whether tasks can write ``df`` partitioned by ``keys`` as it lies.

    They can if that makes at most twice the files that clustered rows would
    need, and no task has more than :data:`OPEN_FILES` partitions to write. Logs
    that arrive in order of time lie so by day.
    """
    def files(rows: str) -> Column:
        return F.ceil(F.col(rows) / max_rows)

    parts = (df.groupBy(F.spark_partition_id().alias("_task"), *keys).agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_folders", F.count(F.lit(1)).over(Window.partitionBy("_task"))))
    found = (parts.groupBy(*keys).agg(F.sum("_rows").alias("_all"), F.sum(files("_rows")).alias("_files"), F.max("_folders").alias("_folders"))
             .agg(F.sum("_files").alias("as_it_lies"), F.sum(files("_all")).alias("clustered"), F.max("_folders").alias("folders")).first())
    return found.folders is not None and found.folders <= OPEN_FILES and found.as_it_lies <= 2 * found.clustered


def replace_partitions(df: DataFrame | None, target: str, partitions: Sequence[dict[str, object]], spark: SparkSession,
                       filled: DataFrame | None = None) -> None:
    """Replace exactly the ``partitions`` of the table at ``target`` with the rows of ``df``.

    A dynamic overwrite leaves partitions without new rows as they were, so those are emptied afterwards.
    ``filled`` holds the partition columns of those with rows, where that is cheaper to tell than by reading ``df``.
    """
    keys, full = list(partitions[0]), set()
    if df is not None:
        write_parquet(cluster_for_write(df, keys), target, partition_by=keys, dynamic_overwrite=True)
        full = {tuple(row) for row in (df if filled is None else filled).select(*keys).distinct().collect()}
    if len(full) == len(partitions) or not existing_paths(spark, [target]):
        return
    rows = spark.read.parquet(target).drop(*keys).limit(0)
    folders = ["/".join([target, *(f"{k}={v}" for k, v in p.items())]) for p in partitions if tuple(p.values()) not in full]
    for folder in existing_paths(spark, folders):
        rows.write.mode("overwrite").parquet(folder)
