"""Ingest raw JSON files into typed staging tables.

Event files are JSON lines in a dated folder tree; catalogue files hold one
JSON object each. Keys are matched to the declared columns by name,
case-insensitively, and values are coerced with ``try_cast``, so an id
written as ``"8"`` loads into a numeric column and a malformed value
becomes null instead of failing the whole load. Strings are then cleaned as
in the staging job (blank to null, over-long text cut).
"""

from __future__ import annotations

import datetime as _dt
import os
import re
from collections.abc import Sequence
from string import Formatter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import trimmed_bigint
from quarry.plans.event_files import clean_strings
from quarry.session import prepare, run_folder
from quarry.sources.files import (columns_by_path, existing_paths, load_json_by_name, load_json_with_defaults,
                                  named_columns, read_tree)
from quarry.sources.sinks import replace_partitions, replace_table
from quarry.sources.tables import SCHEMAS, spread


def ingest_event_json(spark: SparkSession, source: str, out: str | None = None,
                      pattern: str = "*.json", widths: dict[str, int] | None = None) -> DataFrame:
    """Every ``pattern`` file at any depth below ``source`` into the typed, cleaned event staging table."""
    prepare(spark)
    out = out or run_folder(spark, "ingest_event_json")
    events = spread(load_json_by_name(spark, source, SCHEMAS["play_log"], pattern=pattern))
    return replace_table(spark, clean_strings(events, widths), f"{out}/staging_events")


def ingest_song_json(spark: SparkSession, source: str, out: str | None = None,
                     pattern: str = "*.json") -> DataFrame:
    """Catalogue files (one JSON object per file, any depth) into the typed song staging table."""
    prepare(spark)
    out = out or run_folder(spark, "ingest_song_json")
    songs = read_tree(spark, source, pattern, schema=SCHEMAS["song_meta"])
    return replace_table(spark, songs, f"{out}/staging_songs")


# ---------------------------------------------------------------- dated slices

def period_starts(first: str, last: str, grain: str) -> list[_dt.date]:
    """The first day of every period from ``first`` to ``last``."""
    at, end = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last)
    if grain == "day":
        return [at + _dt.timedelta(days=i) for i in range((end - at).days + 1)]
    return [_dt.date(m // 12, m % 12 + 1, 1) for m in range(at.year * 12 + at.month - 1, end.year * 12 + end.month)]


def slice_rows(reader: DataFrameReader, template: str, periods: Sequence[_dt.date]) -> DataFrame | None:
    """All rows of the dated slices in one scan, with ``year``, ``month`` and ``day`` taken from each file's path.

    ``template`` is formatted with ``year``, ``month`` and ``day`` (integers), so both unpadded (``{month}``) and
    padded (``{month:02d}``) layouts work. Slices may be missing; without any the result is None.
    """
    paths = [template.format(year=p.year, month=p.month, day=p.day) for p in periods]
    common = os.path.commonprefix(paths).rpartition("/")[0] + "/"
    wanted = common + ("{" + ",".join(p.removeprefix(common) for p in paths) + "}" if len(paths) > 1 else paths[0].removeprefix(common))
    try:
        rows = reader.load(wanted)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    pattern, places = "", {}
    for text, field, _, _ in Formatter().parse(template):
        pattern += re.escape(text)
        if field:
            pattern += r"(\d+)"
            places.setdefault(field, pattern.count(r"(\d+)"))
    parts = [F.regexp_extract("_metadata.file_path", pattern, n).cast("int").alias(field) for field, n in places.items()]
    return rows.select("*", *parts)


def filled_slices(spark: SparkSession, template: str, periods: Sequence[_dt.date]) -> DataFrame | None:
    """``year``, ``month`` and ``day`` of text files that hold anything, from the file listing alone."""
    files = slice_rows(spark.read.format("binaryFile"), template, periods)
    return None if files is None else files.where("length > 0").drop("path", "modificationTime", "length", "content")


def load_periods(spark: SparkSession, template: str, first: str, last: str, target: str,
                 schema: str, grain: str = "month", fmt: str = "json") -> DataFrame:
    """Load the dated source slices from ``first`` to ``last`` into a period-partitioned table.

    Rows belong to the period of the slice they arrived in, whatever times they
    hold. A rerun or a backfill so replaces exactly the periods it loads; a
    period whose slice is missing or empty ends up empty. One period is a load
    with ``first == last``. All slices are read in one scan.
    """
    prepare(spark)
    keys = ["year", "month", "day"] if grain == "day" else ["year", "month"]
    periods = period_starts(first, last, grain)
    reader = spark.read.format("text") if fmt == "json" else spark.read.schema(schema).format(fmt).option("header", "true")
    rows = slice_rows(reader, template, periods)
    if rows is not None and fmt == "json":
        rows = named_columns(rows, schema)
    filled = filled_slices(spark, template, periods) if fmt == "json" else None
    replace_partitions(rows, target, [{k: getattr(p, k) for k in keys} for p in periods], spark, filled)
    stored_schema = schema + "".join(f", {k} int" for k in keys)
    if not existing_paths(spark, [target]):
        return spark.createDataFrame([], stored_schema)
    return spark.read.schema(stored_schema).parquet(target)


#: For each column of the event table, the path of its value in an event object and the type it is read with.
EVENT_PATHS = [(name, f"$.{name}", kind) for name, kind in (part.split(" ") for part in SCHEMAS["play_log"].split(", ")) if name != "file_path"]
EVENT_DAYS = SCHEMAS["play_log"].replace("ts bigint", "ts timestamp").replace("userId string", "userId bigint").replace("file_path string", "load_date date")


def load_event_days(spark: SparkSession, template: str, first: str, last: str, target: str,
                    paths: Sequence[tuple[str, str, str]] = EVENT_PATHS) -> DataFrame:
    """Load the event files of the days ``first`` to ``last`` into the event table at ``target`` and return the table.

    ``paths`` lists column, path in the object and type for each column. Each loaded day replaces what the table
    holds for it; a day whose files are missing or empty ends up empty, and other days stay as they are.
    """
    prepare(spark)
    days = period_starts(first, last, "day")
    rows = slice_rows(spark.read.format("text"), template, days)
    if rows is not None:
        rows = columns_by_path(rows, paths).withColumns({
            "ts": F.timestamp_millis("ts"), "userId": trimmed_bigint("userId"), "load_date": F.make_date("year", "month", "day")}).drop("year", "month", "day")
    filled = filled_slices(spark, template, days)
    if filled is not None:
        filled = filled.select(F.make_date("year", "month", "day").alias("load_date"))
    replace_partitions(rows, target, [{"load_date": d} for d in days], spark, filled)
    if not existing_paths(spark, [target]):
        return spark.createDataFrame([], EVENT_DAYS)
    return spark.read.schema(EVENT_DAYS).parquet(target)


# ---------------------------------------------------------------- films

#: What a new film has where its object leaves a field out.
FILM_DEFAULTS = {"rental_duration": 3, "rental_rate": "4.99", "replacement_cost": "19.99", "rating": "G"}


def load_new_films(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Load film objects into the typed film table: omitted fields take their defaults, explicit nulls stay null."""
    prepare(spark)
    films = load_json_with_defaults(spark, source, SCHEMAS["film"], FILM_DEFAULTS)
    return replace_table(spark, films, f"{out or run_folder(spark, 'new_films')}/film")
