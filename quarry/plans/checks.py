"""Quality gates over the data set: row counts, nulls, keys, references, domains,
freshness, sensitive data and expected values.

Each job writes its check rows to a table and returns them. With
``raise_on_failure=True`` the job then fails with
:class:`quarry.operators.quality.CheckFailed` when any check did not pass,
which is how a scheduled load is stopped.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import quality as q
from quarry.session import prepare, run_folder
from quarry.sources.sinks import replace_table
from quarry.sources.tables import PROJECT_TABLES, read_table, spread


def store_checks(spark: SparkSession, checks: DataFrame, job: str, out: str | None,
                 raise_on_failure: bool) -> DataFrame:
    """Write the check rows and return them read back; fail the run on request."""
    out = out or run_folder(spark, job)
    stored = replace_table(spark, checks.repartition(1), f"{out}/checks")
    if raise_on_failure:
        q.enforce(stored, job)
    return stored


def table_row_counts(spark: SparkSession, root: str, tables: Sequence[str] = PROJECT_TABLES,
                     out: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Row count of every table; a table is failed when it is empty."""
    prepare(spark)
    checks = q.union_checks(q.has_rows(t, read_table(spark, root, t)) for t in tables)
    return store_checks(spark, checks, "table_row_counts", out, raise_on_failure)


DEFAULT_NOT_NULL = [
    ("song_meta", "title"), ("song_meta", "duration"), ("payment", "amount"),
    ("payment", "payment_date"), ("rental", "rental_date"), ("film", "title"),
    ("trips", "start_time"), ("trips", "end_time"), ("play_log", "ts"), ("play_log", "page"),
]


def _by_table(pairs: Sequence[tuple[str, object]]) -> "OrderedDict[str, list]":
    grouped: OrderedDict[str, list] = OrderedDict()
    for table, item in pairs:
        grouped.setdefault(table, []).append(item)
    return grouped


def not_null_check(spark: SparkSession, root: str, columns: Sequence[tuple[str, str]] = DEFAULT_NOT_NULL,
                   out: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Null counts of columns that must always be filled (empty text is not null)."""
    prepare(spark)
    checks = q.union_checks(q.not_null(t, read_table(spark, root, t), cols)
                            for t, cols in _by_table(columns).items())
    return store_checks(spark, checks, "not_null_check", out, raise_on_failure)


DEFAULT_KEYS = [
    ("song_meta", ["song_id"]), ("payment", ["payment_id"]), ("rental", ["rental_id"]),
    ("renter", ["customer_id"]), ("film", ["film_id"]), ("inventory", ["inventory_id"]),
    ("trips", ["trip_id"]),
]


def key_uniqueness_check(spark: SparkSession, root: str,
                         keys: Sequence[tuple[str, list[str]]] = DEFAULT_KEYS,
                         out: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Key values held by more than one row, per table and key."""
    prepare(spark)
    checks = q.union_checks(q.unique_key(t, read_table(spark, root, t), k) for t, k in keys)
    return store_checks(spark, checks, "key_uniqueness_check", out, raise_on_failure)


DEFAULT_REFERENCES = [
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("staff", "store_id", "store", "store_id"),
    ("trips", "from_station_id", "stations", "id"),
    ("trips", "to_station_id", "stations", "id"),
]


def reference_check(spark: SparkSession, root: str,
                    refs: Sequence[tuple[str, str, str, str]] = DEFAULT_REFERENCES,
                    out: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Foreign-key values that point to no parent row; null references pass."""
    prepare(spark)
    checks = q.union_checks(
        q.references(child, read_table(spark, root, child), col, parent,
                     read_table(spark, root, parent), pcol)
        for child, col, parent, pcol in refs)
    return store_checks(spark, checks, "reference_check", out, raise_on_failure)


DEFAULT_DOMAINS = [
    ("film", "rating", ["G", "PG", "PG-13", "R", "NC-17"]),
    ("play_log", "level", ["free", "paid"]),
    ("play_log", "method", ["GET", "PUT"]),
    ("play_log", "status", (100, 599)),
    ("payment", "amount", ("0.00", "999.99")),
    ("trips", "birthyear", (1900, 2010)),
]


def domain_check(spark: SparkSession, root: str, rules: Sequence[tuple] = DEFAULT_DOMAINS,
                 out: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Values outside their allowed set or inclusive range; nulls pass."""
    prepare(spark)
    grouped = _by_table([(t, (c, allowed)) for t, c, allowed in rules])
    checks = q.union_checks(q.domain(t, read_table(spark, root, t), r) for t, r in grouped.items())
    return store_checks(spark, checks, "domain_check", out, raise_on_failure)


# (table, time column, stored as epoch milliseconds)
DEFAULT_FRESHNESS = [
    ("play_log", "ts", True), ("payment", "payment_date", False),
    ("rental", "rental_date", False), ("trips", "start_time", False),
]


def freshness_check(spark: SparkSession, root: str, as_of: str = "2022-01-04 00:00:00",
                    max_lag_seconds: int = 7 * 86_400,
                    columns: Sequence[tuple[str, str, bool]] = DEFAULT_FRESHNESS,
                    out: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Seconds from each table's newest row to ``as_of``, failed beyond ``max_lag_seconds``."""
    prepare(spark)
    checks = q.union_checks(
        q.freshness(t, read_table(spark, root, t), c, as_of, max_lag_seconds, epoch_ms=ms)
        for t, c, ms in columns)
    return store_checks(spark, checks, "freshness_check", out, raise_on_failure)


# Named patterns for personal or secret data: e-mail addresses and 40-digit hex digests,
# each with a cheap test every match passes (an '@'; at least 40 characters).
DEFAULT_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", lambda c: c.contains("@")),
    ("hex_secret", r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{40}(?![0-9A-Fa-f])", lambda c: F.length(c) >= 40),
]
SENSITIVE_TABLES = ["renter", "staff", "play_log", "access_log"]


def text_columns(df: DataFrame) -> list[tuple[str, Column]]:
    """Every string column and string struct field, struct fields named ``column.field``."""
    found = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            found.append((field.name, F.col(field.name)))
        elif isinstance(field.dataType, T.StructType):
            for sub in field.dataType.fields:
                if isinstance(sub.dataType, T.StringType):
                    found.append((f"{field.name}.{sub.name}", F.col(field.name).getField(sub.name)))
    return found


def sensitive_data_scan(spark: SparkSession, root: str,
                        patterns: Sequence[tuple] = DEFAULT_PATTERNS,
                        tables: Sequence[str] = SENSITIVE_TABLES,
                        out: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Values that look like e-mail addresses or secrets in every text column and text struct field."""
    prepare(spark)
    checks = []
    for t in tables:
        table = read_table(spark, root, t)
        # Only text columns (and structs holding text) are scanned; project them before spreading.
        scanned = sorted({label.split(".")[0] for label, _ in text_columns(table)})
        df = spread(table.select(*scanned))
        checks.append(q.sensitive(t, df, text_columns(df), patterns))
    return store_checks(spark, q.union_checks(checks), "sensitive_data_scan", out, raise_on_failure)


# (name, query returning one row and one column, expected value as text)
DEFAULT_EXPECTED = [
    ("negative_payments", "SELECT count(*) FROM payment WHERE amount < 0", "0"),
    ("trips_without_id", "SELECT count(*) FROM trips WHERE trip_id IS NULL", "0"),
    ("films_without_title", "SELECT count(*) FROM film WHERE title IS NULL", "0"),
    ("unknown_film_ratings",
     "SELECT count(*) FROM film WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')", "0"),
    ("plays_without_ts", "SELECT count(*) FROM play_log WHERE ts IS NULL", "0"),
]


def expected_value_check(spark: SparkSession, root: str,
                         checks: Sequence[tuple[str, str, object]] = DEFAULT_EXPECTED,
                         out: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Run each SQL check over the data set's tables (as temporary views) and compare."""
    prepare(spark)
    for t in PROJECT_TABLES:
        read_table(spark, root, t).createOrReplaceTempView(t)
    rows = q.union_checks(q.expected_value(name, spark.sql(sql), expected)
                          for name, sql, expected in checks)
    return store_checks(spark, rows, "expected_value_check", out, raise_on_failure)
