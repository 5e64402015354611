"""Per-key running sums that stay parallel when one key holds most rows.

``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task; a user with a third of all events would then be sorted by a single
task. :func:`suffix_sum` computes the same newest-first running sum in two
levels:

1. rows are cut into (key, time bucket) slices; inside a slice a windowed
   sum gives each row the total of the rows at or after it;
2. a small table with one row per (key, bucket) holds each slice's total;
   a running sum over it gives, for every slice, the total of all later
   buckets of the same key.

The result is the sum of both parts. With the RANGE frame (default), rows
sharing a timestamp always share a bucket and so share one value. With the
ROWS frame, ties advance one by one in ``tie_breaker`` order. The bucket
width bounds the largest slice; the second level has one row per non-empty
slice, far fewer than the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKET_MS = 3_600_000  # one hour of epoch milliseconds


def _null_safe_keys(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins (value or default, plus an is-null flag) for ``cols``.

    Grouping, windowing and joining on the stand-ins treats null as a value
    of its own with plain equality, so every step partitions the rows by the
    same columns and the final join reuses the window's shuffle.
    """
    names = []
    for i, c in enumerate(cols):
        kind = df.schema[c].dataType
        default = F.lit("").cast(kind) if isinstance(kind, T.StringType) else F.lit(0).cast(kind)
        df = (df.withColumn(f"_kv{i}", F.coalesce(F.col(c), default))
              .withColumn(f"_kn{i}", F.col(c).isNull()))
        names += [f"_kv{i}", f"_kn{i}"]
    return df, names


def suffix_sum(df: DataFrame, key: Sequence[str], ts: str, value: Column, name: str,
               bucket: int = DEFAULT_BUCKET_MS, frame: str = "range",
               tie_breaker: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: per key, the sum of ``value`` over rows at or after this row's ``ts``.

    ``ts`` must be integral (for example epoch milliseconds) and ``bucket``
    is the slice width in the same unit. ``frame="rows"`` counts tied rows
    one by one, ordered by ``tie_breaker`` (newest first, like ``ts``).
    Null keys form a group of their own.
    """
    sliced = (df.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket)))
              .withColumn("_v", F.coalesce(value, F.lit(0))))
    sliced, keys = _null_safe_keys(sliced, [*key, "_bucket"])
    slice_keys, user_keys = keys, keys[:-2]
    if frame == "rows":
        order = [F.col(ts).desc(), *[F.col(c).desc() for c in tie_breaker]]
        in_slice = Window.partitionBy(*slice_keys).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, 0)
    else:
        in_slice = Window.partitionBy(*slice_keys).orderBy(F.col(ts).desc()).rangeBetween(
            Window.unboundedPreceding, 0)
    local = sliced.withColumn("_local", F.sum("_v").over(in_slice))
    totals = sliced.groupBy(*slice_keys).agg(F.sum("_v").alias("_slice_total"))
    # Newest bucket first and the null-time bucket last, as ORDER BY ts DESC NULLS LAST does.
    later = Window.partitionBy(*user_keys).orderBy(F.col(keys[-1]).asc(), F.col(keys[-2]).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*slice_keys,
                            F.coalesce(F.sum("_slice_total").over(later), F.lit(0)).alias("_later"))
    return (local.join(carried, on=slice_keys, how="inner")
            .withColumn(name, F.col("_local") + F.col("_later"))
            .drop("_bucket", "_v", "_local", "_later", *slice_keys))


def suffix_count(df: DataFrame, key: Sequence[str], ts: str, flag: Column, name: str,
                 bucket: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``name``: per key, the number of rows with ``flag`` true and ``ts`` >= this row's ``ts``."""
    hit = F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    out = suffix_sum(df, key, ts, hit, name, bucket=bucket)
    return out.withColumn(name, F.col(name).cast("bigint"))
