"""Text expressions shared by the jobs: ids held as text, names, cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_bigint(c: str | Column) -> Column:
    """Text with surrounding white space removed, cast to bigint; null when that fails."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "").try_cast("bigint")


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first || ' ' || last``; null when either part is null."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def blank_to_null(c: str | Column) -> Column:
    """Null for null, empty or all-white-space text; the text otherwise."""
    col = _c(c)
    return F.when(col.rlike(r"(?U)^\s*$"), F.lit(None)).otherwise(col)


def clean_text(c: str | Column, width: int) -> Column:
    """Blank text to null, then the first ``width`` characters (code points)."""
    return F.substring(blank_to_null(c), 1, width)


def not_blank(c: str | Column) -> Column:
    """True when text is neither null nor the empty string."""
    col = _c(c)
    return col.isNotNull() & (col != "")


def title_case_words(c: str | Column) -> Column:
    """Each space-separated word with its first character upper case and the rest lower case.

    Spaces are kept as they are, so runs of spaces survive; Spark's ``initcap``
    would treat other characters as separators too.
    """
    words = F.split(_c(c), " ", -1)
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
        " ",
    )


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
