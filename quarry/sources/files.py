"""Readers and writers for raw files: JSON lines, CSV, plain text and file listings.

All reads are Spark's own distributed readers; nothing is listed or parsed
on the driver beyond what Spark's file index does. Declared schemas are the
default (no inference pass over the data); inference is offered where a
caller asks for it, at the price of an extra scan.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import spread

def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths (files, folders or globs) that exist; checked when each reader is created, no job runs."""
    found = []
    for path in paths:
        try:
            spark.read.format("binaryFile").load(path)
        except AnalysisException:
            continue
        found.append(path)
    return found


# ---------------------------------------------------------------- JSON


def read_json(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """JSON lines from a file, folder or glob, schema inferred (one extra scan)."""
    return spark.read.json(path)


def read_json_typed(spark: SparkSession, path: str | Sequence[str], schema: str | T.StructType) -> DataFrame:
    """JSON lines with a declared schema; fields not declared are dropped.

    A field whose text does not fit its declared type reads as null, and a
    key must match the declared name exactly; :func:`load_json_by_name` is
    the forgiving variant.
    """
    return spark.read.schema(schema).json(path)


def read_tree(spark: SparkSession, root: str, pattern: str = "*.json",
              schema: str | T.StructType | None = None, fmt: str = "json") -> DataFrame:
    """Every file matching ``pattern`` at any depth below ``root``."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(root)


def _json_by_name(lines: DataFrame) -> DataFrame:
    """Each line's object as a text map with lower-cased keys, in ``_f``, beside the other columns."""
    fields = F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType()))
    return lines.withColumn("_f", F.transform_keys(fields, lambda k, v: F.lower(k))).drop("value")


def named_columns(lines: DataFrame, schema: str | T.StructType) -> DataFrame:
    """Bind JSON ``value`` lines to the declared columns by name; other columns of ``lines`` stay."""
    target = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    parsed = _json_by_name(lines)
    return parsed.select(*[F.element_at(F.col("_f"), F.lit(f.name.lower())).try_cast(f.dataType)
                           .alias(f.name) for f in target.fields], *[c for c in parsed.columns if c != "_f"])


def load_json_by_name(spark: SparkSession, path: str | Sequence[str],
                      schema: str | T.StructType, pattern: str | None = None) -> DataFrame:
    """Bulk load matching JSON keys to columns by name, case-insensitively, with coercion.

    Each line is parsed once into a text map with lower-cased keys; every
    declared column takes the value of its lower-cased name and is cast with
    ``try_cast``: ``"8"`` loads into an integer column, and text that does
    not fit becomes null instead of failing the load. With ``pattern``,
    ``path`` is a folder searched at any depth for matching files.
    """
    reader = spark.read
    if pattern is not None:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    return named_columns(reader.text(path), schema)


def load_json_with_defaults(spark: SparkSession, path: str | Sequence[str], schema: str | T.StructType,
                            defaults: Mapping[str, object]) -> DataFrame:
    """Load JSON lines whose objects may leave out fields: those take their default, an explicit null stays null.

    Fields without a default are null when missing. Lists and objects are read with their declared type.
    """
    target = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    def column(field: T.StructField) -> Column:
        text = F.element_at(F.col("_f"), F.lit(field.name.lower()))
        nested = isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType))
        value = F.from_json(text, field.dataType) if nested else text.try_cast(field.dataType)
        if field.name in defaults:
            given = F.map_contains_key(F.col("_f"), F.lit(field.name.lower()))
            value = F.when(given, value).otherwise(F.lit(defaults[field.name]).cast(field.dataType))
        return value.alias(field.name)

    return _json_by_name(spark.read.text(path)).select(*[column(f) for f in target.fields])


#: Paths through object fields only, such as ``$.user.id``.
_FIELDS = re.compile(r"\$(\.\w+)+")


def columns_by_path(lines: DataFrame, mapping: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Bind JSON ``value`` lines through a list of (column, ``$.path``, type); other columns of ``lines`` stay.

    Each line is parsed once for all paths through object fields. Paths of another form, or that lead to an
    object of which other paths read a part, are looked up one by one.
    """
    paths = [path for _, path, _ in mapping]
    together = {p for p in paths if _FIELDS.fullmatch(p) and not any(q.startswith(f"{p}.") for q in paths)}
    tree: dict = {}
    for path in sorted(together):
        *above, leaf = path.split(".")[1:]
        at = tree
        for name in above:
            at = at.setdefault(name, {})
        at[leaf] = None

    def struct(fields: dict) -> T.StructType:
        return T.StructType([T.StructField(k, struct(v) if v else T.StringType()) for k, v in fields.items()])

    parsed = lines.withColumn("_j", F.from_json("value", struct(tree))) if tree else lines
    bound = []
    for name, path, kind in mapping:
        value = F.get_json_object("value", path)
        if path in together:
            value = F.col("_j")
            for part in path.split(".")[1:]:
                value = value[part]
        bound.append(value.try_cast(kind).alias(name))
    return parsed.select(*bound, *[c for c in lines.columns if c != "value"])


def load_json_by_path(spark: SparkSession, path: str | Sequence[str],
                      mapping: Sequence[tuple[str, str, str]],
                      epoch_ms: Sequence[str] = ()) -> DataFrame:
    """Bulk load through a JSONPath list: (column, ``$.path``, type) per column.

    Columns named in ``epoch_ms`` hold epoch milliseconds and load as
    timestamps.
    """
    as_read = [(name, where, "bigint" if name in epoch_ms else kind) for name, where, kind in mapping]
    return columns_by_path(spark.read.text(path), as_read).withColumns({c: F.timestamp_millis(c) for c in epoch_ms})


# ---------------------------------------------------------------- delimited text

CSV_DEFAULTS = {"quote": '"', "escape": '"', "encoding": "UTF-8"}


def read_csv(spark: SparkSession, path: str | Sequence[str], sep: str = ",", header: bool = True,
             infer: bool = False) -> DataFrame:
    """All-string columns, or inferred types (an extra scan) with ``infer``."""
    return spark.read.options(**CSV_DEFAULTS).csv(path, sep=sep, header=header, inferSchema=infer)


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: str | T.StructType,
                   sep: str = ",", header: bool = True, strict: bool = False,
                   date_format: str | None = None) -> DataFrame:
    """Declared CSV schema bound by position; ``strict`` fails on the first bad row."""
    reader = spark.read.options(**CSV_DEFAULTS).schema(schema).option("sep", sep).option(
        "header", str(header).lower()).option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(path)


def load_delimited(spark: SparkSession, path: str, schema: str | T.StructType,
                   delimiter: str = ",", skip_header: bool = True) -> DataFrame:
    """Positional load of delimited files skipping one header line; a malformed row fails it."""
    return read_csv_typed(spark, path, schema, sep=delimiter, header=skip_header, strict=True)


def load_compressed(spark: SparkSession, prefix: str, schema: str | T.StructType,
                    delimiter: str = ",", header: bool = False) -> DataFrame:
    """Gzip parts sharing a name prefix, or one large gzip file.

    A gzip file cannot be split, so one large file arrives as one partition;
    it is then spread over the cluster's cores before any further work.
    """
    return spread(read_csv_typed(spark, prefix + "*", schema, sep=delimiter, header=header))


#: An element of an array literal: quoted text with backslash escapes, or plain text.
_ELEMENT = r'"(?:[^"\\]++|\\[\s\S])*+"|[^,"{}]++'


def array_literal(text: Column) -> Column:
    """Parse a ``{a,"b, c",NULL}`` array literal into an array of strings; ``{}`` is empty.

    Quoted elements may hold anything, with a backslash before quotes and backslashes. Only a bare NULL is null.
    """
    elements = F.regexp_extract_all(text, F.lit(_ELEMENT), F.lit(0))

    def value(element: Column) -> Column:
        inner = F.substring(element, F.lit(2), F.length(element) - 2)
        return F.when(element.startswith('"'), F.regexp_replace(inner, r"\\([\s\S])", "$1")).when(F.upper(element) != "NULL", element)

    return F.transform(elements, value)


def to_array_literal(elements: Column) -> Column:
    """An array of strings as a literal that :func:`array_literal` reads back unchanged."""
    quoted = F.transform(elements, lambda e: F.coalesce(
        F.concat(F.lit('"'), F.regexp_replace(e, r'(["\\])', r"\\$1"), F.lit('"')), F.lit("NULL")))
    return F.concat(F.lit("{"), F.array_join(quoted, ","), F.lit("}"))


#: Stands for null while a CSV file is read, so that null and quoted empty text stay apart.
NULL_MARK = "\x00null\x00"
EXACT_CSV = {**CSV_DEFAULTS, "header": "false", "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_exact_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write CSV that :func:`read_exact_csv` reads back unchanged; arrays of strings become literals."""
    lists = [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    rows = df.withColumns({c: to_array_literal(F.col(c)) for c in lists})
    rows.write.mode("overwrite").options(**{**EXACT_CSV, "header": str(header).lower(), "nullValue": "", "emptyValue": '""'}).csv(path)


def read_exact_csv(spark: SparkSession, path: str | Sequence[str], schema: str | T.StructType, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """CSV in declared types, null and empty text apart, ``{...}`` literals as arrays; a malformed row fails it."""
    target = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    lists = {f.name for f in target.fields if isinstance(f.dataType, T.ArrayType)}
    as_read = T.StructType([T.StructField(f.name, T.StringType() if f.name in lists else f.dataType) for f in target.fields])
    options = {**EXACT_CSV, "header": str(header).lower(), "sep": sep, "nullValue": NULL_MARK, "emptyValue": "", "mode": "FAILFAST"}
    rows = spark.read.schema(as_read).options(**options).csv(path)
    return rows.withColumns({c: array_literal(F.col(c)) for c in lists})


def load_array_csv(spark: SparkSession, path: str | Sequence[str], schema: str | T.StructType,
                   array_columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Headerless CSV whose ``array_columns`` hold ``{...}`` literals, loaded as arrays."""
    target = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    as_read = T.StructType([T.StructField(f.name, T.StringType() if f.name in array_columns else f.dataType)
                            for f in target.fields])
    raw = read_csv_typed(spark, path, as_read, sep=sep, header=False)
    return raw.select(*[array_literal(F.col(f.name)).alias(f.name) if f.name in array_columns
                        else F.col(f.name) for f in target.fields])


def read_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One ``value`` row per line; gzip files are read transparently."""
    return spark.read.text(path)


# ---------------------------------------------------------------- listings and writers


def file_manifest(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Files under ``root`` (any depth) as a table of path, size and modification time.

    Only the listing columns are selected, so file contents are never read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).load(root)
            .select("path", "length", "modificationTime"))


def write_csv(df: DataFrame, path: str, quote_all: bool = False, sep: str = ",",
              mode: str = "overwrite") -> None:
    """CSV with a header; inner quotes doubled; optionally every field quoted."""
    (df.write.mode(mode).options(**CSV_DEFAULTS)
     .options(header="true", sep=sep, quoteAll=str(quote_all).lower(),
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(path))


def write_columnar(df: DataFrame, path: str, codec: str = "snappy", mode: str = "overwrite") -> None:
    """Parquet with the given compression codec (snappy, zstd, gzip, none, ...)."""
    df.write.mode(mode).option("compression", codec).parquet(path)
