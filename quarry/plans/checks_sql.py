"""Reference SQL for the quality-check jobs in :mod:`quarry.plans.checks`, generated
from the same default rule lists the jobs use."""

from __future__ import annotations

from quarry.plans import checks as c
from quarry.sources.tables import PROJECT_TABLES, SCHEMAS

_ROW = ("SELECT '{check}' AS \"check\", '{table}' AS table_name, {column} AS column_name, "
        "CAST({observed} AS BIGINT) AS observed, {passed} AS passed")


def _lit(text: str | None) -> str:
    return "CAST(NULL AS VARCHAR)" if text is None else "'" + text.replace("'", "''") + "'"


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    _ROW.format(check="has_rows", table=t, column=_lit(None), observed=f"(SELECT count(*) FROM {t})",
                passed=f"(SELECT count(*) FROM {t}) > 0")
    for t in PROJECT_TABLES)

NOT_NULL_CHECK_SQL = "\nUNION ALL\n".join(
    _ROW.format(check="not_null", table=t, column=_lit(col),
                observed=f"(SELECT count(*) FROM {t} WHERE {col} IS NULL)",
                passed=f"(SELECT count(*) FROM {t} WHERE {col} IS NULL) = 0")
    for t, col in c.DEFAULT_NOT_NULL)


def _repeated(t: str, key: list[str]) -> str:
    cols = ", ".join(key)
    filled = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return f"(SELECT count(*) FROM (SELECT {cols} FROM {t} WHERE {filled} GROUP BY {cols} HAVING count(*) > 1))"


KEY_UNIQUENESS_CHECK_SQL = "\nUNION ALL\n".join(
    _ROW.format(check="unique", table=t, column=_lit(",".join(k)), observed=_repeated(t, k),
                passed=f"{_repeated(t, k)} = 0")
    for t, k in c.DEFAULT_KEYS)


def _orphans(child: str, col: str, parent: str, pcol: str) -> str:
    return (f"(SELECT count(*) FROM {child} x WHERE x.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} y WHERE y.{pcol} = x.{col}))")


REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    _ROW.format(check=f"references {parent}.{pcol}", table=child, column=_lit(col),
                observed=_orphans(child, col, parent, pcol),
                passed=f"{_orphans(child, col, parent, pcol)} = 0")
    for child, col, parent, pcol in c.DEFAULT_REFERENCES)


def _breaks(t: str, col: str, allowed) -> str:
    if isinstance(allowed, tuple):
        ok = f"{col} BETWEEN {allowed[0]} AND {allowed[1]}"
    else:
        ok = f"{col} IN ({', '.join(_lit(a) for a in allowed)})"
    return f"(SELECT count(*) FROM {t} WHERE {col} IS NOT NULL AND NOT ({ok}))"


DOMAIN_CHECK_SQL = "\nUNION ALL\n".join(
    _ROW.format(check="domain", table=t, column=_lit(col), observed=_breaks(t, col, allowed),
                passed=f"{_breaks(t, col, allowed)} = 0")
    for t, col, allowed in c.DEFAULT_DOMAINS)


def _lag(t: str, col: str, epoch_ms: bool) -> str:
    ts = f"epoch_ms({col})" if epoch_ms else col
    micros = f"(epoch_us(TIMESTAMP '2022-01-04 00:00:00') - epoch_us((SELECT max({ts}) FROM {t})))"
    return f"CAST(trunc({micros} / 1000000) AS BIGINT)"


FRESHNESS_CHECK_SQL = "\nUNION ALL\n".join(
    _ROW.format(check="fresh", table=t, column=_lit(col), observed=_lag(t, col, ms),
                passed=f"coalesce({_lag(t, col, ms)} <= {7 * 86_400}, FALSE)")
    for t, col, ms in c.DEFAULT_FRESHNESS)


def _string_fields(ddl: str) -> list[str]:
    """Top-level string columns and string struct fields (as ``column.field``) of a DDL list."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            fields.append(ddl[start:i].strip())
            start = i + 1
    found = []
    for f in fields:
        name, kind = f.split(" ", 1)
        if kind == "string":
            found.append(name)
        elif kind.startswith("struct<"):
            for sub in kind[len("struct<"):-1].split(","):
                sub_name, sub_kind = sub.split(":")
                if sub_kind == "string":
                    found.append(f"{name}.{sub_name}")
    return found


# DuckDB has no look-around: a 40-digit run bounded by non-hex characters or the ends.
_SQL_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "hex_secret": r"(^|[^0-9A-Fa-f])[0-9A-Fa-f]{40}([^0-9A-Fa-f]|$)",
}


def _hits(t: str, column: str, regex: str) -> str:
    expr = column if "." not in column else "struct_extract({}, '{}')".format(*column.split("."))
    return f"(SELECT count(*) FROM {t} WHERE {expr} IS NOT NULL AND regexp_matches({expr}, '{regex}'))"


SENSITIVE_DATA_SCAN_SQL = "\nUNION ALL\n".join(
    _ROW.format(check=f"sensitive {name}", table=t, column=_lit(col),
                observed=_hits(t, col, _SQL_PATTERNS[name]),
                passed=f"{_hits(t, col, _SQL_PATTERNS[name])} = 0")
    for t in c.SENSITIVE_TABLES for col in _string_fields(SCHEMAS[t]) for name, *_ in c.DEFAULT_PATTERNS)

EXPECTED_VALUE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT {_lit(name)} AS name, CAST(({sql}) AS VARCHAR) AS observed, {_lit(str(expected))} AS expected, "
    f"coalesce(CAST(({sql}) AS VARCHAR) = {_lit(str(expected))}, FALSE) AS passed"
    for name, sql, expected in c.DEFAULT_EXPECTED)
