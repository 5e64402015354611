"""Applying a batch of changed rows to a keyed table and stamping what really changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stamp_updates(target: DataFrame, changes: DataFrame, key: Sequence[str],
                  compared: Sequence[str], stamp: str, as_of: Column) -> DataFrame:
    """``target`` with ``changes`` (one row per key) applied by ``key``.

    Rows whose key is in ``changes`` take the changed values; their ``stamp``
    column becomes ``as_of`` when any ``compared`` column differs from the
    stored value (two nulls are equal) and is kept otherwise. Rows outside
    the batch are unchanged. One left join on the key; no row is dropped.
    """
    key = list(key)
    carried = [c for c in target.columns if c not in key and c in changes.columns and c != stamp]
    new = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in carried],
                         F.lit(True).alias("_in_batch"))
    joined = target.join(new, on=key, how="left")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    changed = F.lit(False)
    for c in compared:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    cols = []
    for c in target.columns:
        if c == stamp:
            cols.append(F.when(in_batch & changed, as_of).otherwise(F.col(c)).alias(c))
        elif c in carried:
            cols.append(F.when(in_batch, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
