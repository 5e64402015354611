"""Generated keys: unique ids and dense, ordered ids without a single-task window.

A window ``row_number()`` with no partition key runs in one task. Instead the
rows are range-partitioned on the order columns and sorted inside each
partition, then checkpointed to the shared folder so partition contents are
fixed. Each row's number is its position inside its partition plus the row
count of all earlier partitions; the per-partition counts form a table with
one row per partition, which is all that is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def unique_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique (not dense, not repeatable) bigint id; write the result to fix it."""
    return df.withColumn(name, F.monotonically_increasing_id())


def dense_ids(df: DataFrame, name: str, order: Sequence[str] | None = None,
              start: int = 1) -> DataFrame:
    """Add ids ``start, start+1, ...`` without gaps.

    With ``order``, ids follow the ascending order of those columns (strings
    in code-point order) and repeat across runs over the same input. Without
    it, ids follow the stored order of the rows.
    """
    if order:
        laid_out = (df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order])
                    .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order]))
    else:
        laid_out = df
    fixed = laid_out.checkpoint(eager=True)
    numbered = (fixed
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright(F.col("_mid"), _PARTITION_BITS))
                .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_BITS)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    # One row per partition: small by construction, so it is broadcast.
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + F.lit(start))
                        .cast("bigint"))
            .drop("_mid", "_part", "_pos", "_offset"))
