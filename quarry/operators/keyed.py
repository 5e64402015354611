"""Keyed loads on plain Parquet: first row wins, last row wins.

Both reduce to one aggregate per key with ``min_by`` / ``max_by`` over an
ordering struct, or ``min`` / ``max`` where that struct is the whole row. These aggregates combine map-side, so a hot key that holds
a large share of the rows is pre-reduced in every task before the shuffle
instead of landing whole in one task. Loading a batch into an existing table
is a union with the stored rows followed by the same reduction, so applying
batches in any grouping, or twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[str], by, whole) -> DataFrame:
    values = [c for c in df.columns if c not in key]
    ordered = F.struct(*[F.col(c) for c in order])
    # An order that holds all values is the row itself, so each value is moved once.
    picked = whole(ordered) if set(values) <= set(order) else by(F.struct(*[F.col(c) for c in values]), ordered)
    return (df.groupBy(*key).agg(picked.alias("_row"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])
            .select(*df.columns))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (compared left to right)."""
    return _pick(df, key, order, F.max_by, F.max)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values (compared left to right)."""
    return _pick(df, key, order, F.min_by, F.min)


def upsert_latest(target: DataFrame | None, batch: DataFrame, key: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Apply ``batch`` to ``target``: a repeated key is overwritten by its latest row."""
    rows = batch if target is None else target.unionByName(batch)
    return latest_per_key(rows, key, order)


def insert_if_absent(target: DataFrame | None, batch: DataFrame, key: Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` to append to ``target``: the first row of each key not yet present."""
    fresh = first_per_key(batch, key, order)
    if target is None:
        return fresh
    return fresh.join(target.select(*key), on=list(key), how="left_anti")
