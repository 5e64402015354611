"""Normal forms and their inverse: list columns to rows, parent/child splits,
keyed lookup tables, and pre-joined read-optimised tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.keys import dense_ids


def normalize_1nf(df: DataFrame, key: Sequence[str], array_col: str, name: str,
                  position: str = "position") -> DataFrame:
    """One row per element of ``array_col`` (0-based position kept); null and empty lists give none."""
    return df.select(*key, F.posexplode(array_col).alias(position, name)).select(
        *key, F.col(position).cast("int").alias(position), name)


def normalize_2nf(df: DataFrame, parent_key: Sequence[str], parent_columns: Sequence[str],
                  child_columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split attributes that depend on the parent key from the child rows.

    Returns (parent table: one row per distinct parent attributes,
    child table: the child columns with the parent key).
    """
    parent = df.select(*parent_key, *parent_columns).distinct()
    child = df.select(*parent_key, *child_columns)
    return parent, child


def normalize_3nf(df: DataFrame, attributes: Sequence[str], key_name: str) -> tuple[DataFrame, DataFrame]:
    """Move a transitively dependent attribute group to a keyed table.

    Returns (lookup table with dense ``key_name`` ids in attribute order,
    input with the attributes replaced by ``key_name``). Joining the two on
    ``key_name`` restores the input exactly; null attribute groups keep a null key.
    """
    present = F.lit(False)
    for a in attributes:
        present = present | F.col(a).isNotNull()
    lookup = dense_ids(df.select(*attributes).where(present).distinct(), key_name, order=list(attributes))
    cond = [df[a].eqNullSafe(lookup[a]) for a in attributes]
    keyed = df.join(lookup, cond, "left").select(
        *[df[c] for c in df.columns if c not in attributes], lookup[key_name])
    return lookup.select(key_name, *attributes), keyed


def denormalize(base: DataFrame, steps: Sequence[tuple[DataFrame, Sequence[str], str]]) -> DataFrame:
    """Pre-join ``base`` along ``steps`` of (table, join keys, join type) into one wide table."""
    out = base
    for table, keys, how in steps:
        out = out.join(table, list(keys), how)
    return out
