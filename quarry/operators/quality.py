"""Data-quality checks as distributed aggregates, plus a gate that fails a run.

Every check returns rows of ``(check, table_name, column_name, observed,
passed)``. Checks on one table are folded into a single aggregate so the
table is scanned once however many columns are checked. Nothing but the
check rows (one per rule) ever reaches the driver, and only in
:func:`enforce`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import whole_seconds_between

CHECK_COLUMNS = ["check", "table_name", "column_name", "observed", "passed"]


class CheckFailed(ValueError):
    """Raised by :func:`enforce` when at least one check did not pass."""


def _rows(agg: DataFrame, specs: Sequence[tuple[str, str, str | None, Column, Column]]) -> DataFrame:
    """Turn one aggregated row into one check row per spec.

    ``specs`` holds (check, table, column, observed expression over ``agg``,
    passed expression over ``observed``).
    """
    entries = [
        F.struct(F.lit(chk).alias("check"), F.lit(tbl).alias("table_name"),
                 F.lit(col).cast("string").alias("column_name"),
                 obs.cast("bigint").alias("observed"))
        for chk, tbl, col, obs, _ in specs
    ]
    exploded = agg.select(F.inline(F.array(*entries)))
    passed = specs[0][4] if specs else F.lit(True)
    return exploded.withColumn("passed", passed).select(*CHECK_COLUMNS)


def union_checks(parts: Iterable[DataFrame]) -> DataFrame:
    """Stack check-row DataFrames into one."""
    return reduce(lambda a, b: a.unionByName(b), list(parts))


def has_rows(name: str, df: DataFrame) -> DataFrame:
    """One check row: the table's row count, passing when above zero."""
    agg = df.agg(F.count(F.lit(1)).alias("n"))
    return _rows(agg, [("has_rows", name, None, F.col("n"), F.col("observed") > 0)])


def not_null(name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One check row per column: how many values are null, passing at zero."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return _rows(agg, [("not_null", name, c, F.col(f"n{i}"), F.col("observed") == 0)
                       for i, c in enumerate(columns)])


def unique_key(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One check row: how many key values (nulls ignored) occur in more than one row."""
    filled = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    repeated = (df.where(filled).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("n")))
    return _rows(repeated, [("unique", name, ",".join(key), F.col("n"), F.col("observed") == 0)])


def references(child_name: str, child: DataFrame, column: str, parent_name: str,
               parent: DataFrame, parent_column: str) -> DataFrame:
    """One check row: child rows whose non-null key has no parent row (an anti join)."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    orphans = (child.select(F.col(column).alias("_child_key")).where(F.col("_child_key").isNotNull())
               .join(keys, F.col("_child_key") == F.col("_parent_key"), "left_anti")
               .agg(F.count(F.lit(1)).alias("n")))
    return _rows(orphans, [(f"references {parent_name}.{parent_column}", child_name, column,
                            F.col("n"), F.col("observed") == 0)])


def domain(name: str, df: DataFrame, rules: Sequence[tuple[str, object]]) -> DataFrame:
    """``rules`` holds (column, allowed) with allowed a list of values or a (low, high) tuple."""
    breaks = []
    for column, allowed in rules:
        c = F.col(column)
        if isinstance(allowed, tuple):
            low, high = allowed
            ok = c.between(F.lit(low).cast(df.schema[column].dataType),
                           F.lit(high).cast(df.schema[column].dataType))
        else:
            ok = c.isin(list(allowed))
        breaks.append(F.count_if(c.isNotNull() & ~ok))
    agg = df.agg(*[b.alias(f"n{i}") for i, b in enumerate(breaks)])
    return _rows(agg, [("domain", name, col, F.col(f"n{i}"), F.col("observed") == 0)
                       for i, (col, _) in enumerate(rules)])


def freshness(name: str, df: DataFrame, column: str, as_of: str, max_lag_seconds: int,
              epoch_ms: bool = False) -> DataFrame:
    """One check row: whole seconds from the newest value of ``column`` to ``as_of``."""
    c = F.timestamp_millis(F.col(column)) if epoch_ms else F.col(column).cast("timestamp")
    agg = df.agg(F.max(c).alias("latest"))
    lag = whole_seconds_between(F.col("latest"), F.lit(as_of).cast("timestamp"))
    return _rows(agg.select(lag.alias("lag")),
                 [("fresh", name, column, F.col("lag"),
                   F.col("observed").isNotNull() & (F.col("observed") <= max_lag_seconds))])


def sensitive(name: str, df: DataFrame, columns: Sequence[tuple[str, Column]],
              patterns: Sequence[tuple]) -> DataFrame:
    """``columns`` holds (reported name, column expression) pairs of text to scan.

    ``patterns`` holds (name, regex) or (name, regex, prefilter): a prefilter
    is a cheap test every match must pass (a required character, a minimum
    length); it runs first so the regular expression only sees candidates.
    """
    counts, specs = [], []
    for ci, (label, expr) in enumerate(columns):
        for pi, pattern in enumerate(patterns):
            pname, regex = pattern[0], pattern[1]
            alias = f"n{ci}_{pi}"
            hit = expr.isNotNull()
            if len(pattern) > 2 and pattern[2] is not None:
                hit = hit & pattern[2](expr)
            hit = hit & expr.rlike(regex)
            counts.append(F.count_if(hit).alias(alias))
            specs.append((f"sensitive {pname}", name, label, F.col(alias), F.col("observed") == 0))
    return _rows(df.agg(*counts), specs)


def expected_value(name: str, result: DataFrame, expected: object) -> DataFrame:
    """Compare a one-row, one-column query result with ``expected`` (compared as text)."""
    first = result.columns[0]
    agg = result.agg(F.count(F.lit(1)).alias("n"), F.first(F.col(first).cast("string")).alias("v"))
    exp = F.lit(None if expected is None else str(expected)).cast("string")
    observed = F.when(F.col("n") == 1, F.col("v"))
    ok = (F.col("n") == 1) & observed.eqNullSafe(exp)
    return agg.select(F.lit(name).alias("name"), observed.alias("observed"),
                      exp.alias("expected"), ok.alias("passed"))


def enforce(checks: DataFrame, label: str = "check") -> None:
    """Raise :class:`CheckFailed` naming the failed rows, if any."""
    failed = checks.where(~F.coalesce(F.col("passed"), F.lit(False)))
    shown = failed.limit(50).collect()
    if shown:
        raise CheckFailed(f"{failed.count()} {label} row(s) failed, among them: " +
                          "; ".join(str(r.asDict()) for r in shown))
