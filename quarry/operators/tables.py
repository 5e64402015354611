"""Catalog and table maintenance: namespaces, resets, appends, truncate-loads,
defaults and key propagation.

Tables are Parquet at explicit locations registered in the session catalog,
so they survive the session and can be read by any engine that reads Parquet.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def reset_tables(spark: SparkSession, namespace: str, location: str,
                 schemas: Mapping[str, str]) -> None:
    """Create ``namespace`` if needed, then drop and re-create each table empty.

    ``schemas`` maps table names to DDL column lists; each table lives in
    ``location/<name>``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for name, ddl in schemas.items():
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        spark.createDataFrame([], ddl).write.mode("overwrite").parquet(f"{location}/{name}")
        spark.sql(f"CREATE TABLE `{namespace}`.`{name}` ({ddl}) USING parquet "
                  f"LOCATION '{location}/{name}'")


def describe_columns(df: DataFrame) -> DataFrame:
    """Column names and Spark types of ``df`` as a two-column table."""
    spark = df.sparkSession
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string, nullable boolean")


def sql_view(spark: SparkSession, views: Mapping[str, DataFrame], query: str,
             args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``views`` as temporary views and run ``query`` over them with named ``args``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))


def append_rows(df: DataFrame, path: str) -> None:
    """Append-only insert (fact tables)."""
    df.write.mode("append").parquet(path)


def load_dimension(df: DataFrame, path: str, truncate: bool = False) -> None:
    """Truncate-insert when ``truncate``, append otherwise."""
    df.write.mode("overwrite" if truncate else "append").parquet(path)


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column | object],
                   schema: Mapping[str, str] | None = None) -> DataFrame:
    """Fill columns the input omits with their defaults; present columns, nulls included, stay."""
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            col = value if isinstance(value, Column) else F.lit(value)
            if schema and name in schema:
                col = col.cast(schema[name])
            out = out.withColumn(name, col)
    return out


def propagate_keys(child: DataFrame, column: str, key_map: DataFrame,
                   old: str = "old_key", new: str = "new_key") -> DataFrame:
    """Cascade key updates: child rows whose ``column`` appears in ``key_map`` take the new key."""
    mapping = key_map.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    joined = child.join(mapping, child[column] == mapping["_old"], "left")
    return joined.select(*[
        F.when(F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col(c)).alias(c) if c == column
        else F.col(c) for c in child.columns])


def blocked_deletes(parent_keys: DataFrame, child: DataFrame, column: str, key: str) -> DataFrame:
    """Parent keys a delete must refuse (restrict) because child rows still refer to them."""
    return parent_keys.join(child.select(F.col(column).alias(key)), key, "left_semi")


def null_deleted_references(child: DataFrame, column: str, deleted: DataFrame, key: str) -> DataFrame:
    """Child rows with references to deleted parents set to null (on delete set null)."""
    gone = deleted.select(F.col(key).alias("_gone")).distinct()
    joined = child.join(gone, child[column] == gone["_gone"], "left")
    return joined.select(*[
        F.when(F.col("_gone").isNotNull(), F.lit(None).cast(child.schema[c].dataType))
        .otherwise(F.col(c)).alias(c) if c == column else F.col(c) for c in child.columns])


def delete_restrictions(requests: DataFrame, key: str,
                        children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """For each key proposed for deletion, the child rows still referring to it.

    ``children`` maps a name to (child table, referring column). Each child is
    reduced to one count per referenced key (map-side partial aggregation, so
    a key referred to by most rows costs no more than any other) and joined
    to the requested keys. Returns the key, one ``<name>_refs`` count per child
    and ``blocked``: true when any reference remains (on delete restrict).
    """
    out = requests.select(key).distinct()
    counts = []
    for name, (child, column) in children.items():
        refs = (child.where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias(f"{name}_refs")))
        out = out.join(refs, key, "left")
        counts.append(F.coalesce(F.col(f"{name}_refs"), F.lit(0)).alias(f"{name}_refs"))
    blocked = F.lit(False)
    for c in counts:
        blocked = blocked | (c > 0)
    return out.select(key, *counts, blocked.alias("blocked"))
