"""Loads and exports of the raw event log: staging, CSV, day folders, manifests, totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import clean_text, not_blank, trimmed_bigint
from quarry.functions.time import from_epoch_ms
from quarry.plans.music_star import song_plays
from quarry.session import prepare, run_folder
from quarry.sources.sinks import cluster_for_write, open_files, read_back, replace_table, write_parquet
from quarry.sources.tables import read_table, spread
from quarry.sources.versions import current_folder, keeps_one_copy, new_version

DEFAULT_WIDTH = 256


def clean_strings(df: DataFrame, widths: dict[str, int] | None = None,
                  default_width: int = DEFAULT_WIDTH) -> DataFrame:
    """Blank text to null and over-long text cut, column by column; other columns copied."""
    widths = widths or {}
    return df.select(*[
        clean_text(f.name, widths.get(f.name, default_width)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


@keeps_one_copy
def stage_play_events(spark: SparkSession, root: str, out: str | None = None,
                      widths: dict[str, int] | None = None) -> DataFrame:
    """Typed staging copy of the event log, replaced on every run."""
    prepare(spark)
    staged = clean_strings(spread(read_table(spark, root, "play_log")), widths)
    return replace_table(spark, staged, f"{out}/staging_events")


# Columns of the consolidated event CSV, in file order.
CSV_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
               "location", "sessionId", "song", "userId"]

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


@keeps_one_copy
def event_csv_consolidate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Events that name an artist, as one eleven-column CSV folder, read back."""
    prepare(spark)
    events = read_table(spark, root, "play_log").where(not_blank("artist")).select(*CSV_COLUMNS)
    path = f"{out}/event_datafile_new"
    events.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return read_csv_keeping_empty(spark, path, events.schema)


# Stands for a quoted empty field while reading; no text column holds it.
_EMPTY_MARK = "\u0000"


def read_csv_keeping_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written with :data:`CSV_OPTIONS`: empty field is null, ``""`` is empty text.

    Spark's reader would turn both into null, since a quoted empty field is
    compared with the null marker; reading it as a marker keeps them apart.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).schema(schema).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


@keeps_one_copy
def capped_partition_export(spark: SparkSession, root: str, out: str | None = None,
                            max_rows: int = 100_000, cluster: bool = True) -> DataFrame:
    """The event log in one folder per UTC day, at most ``max_rows`` rows per file.

    With ``cluster`` the rows are brought together by day, so each task writes few
    day folders and the file count follows the data size instead of tasks times
    days. A log in order of time, with few days for each task, is written as it is;
    otherwise adaptive execution spreads a busy day over several tasks. Without
    ``cluster`` there is never a shuffle. The writer starts a new file whenever one
    reaches the cap.
    """
    prepare(spark)
    events = read_table(spark, root, "play_log")
    with_day = events.withColumn("day", F.to_date(from_epoch_ms("ts")))
    path = f"{out}/events_by_day"
    laid = cluster_for_write(with_day, ["day"], max_rows) if cluster else with_day
    with open_files(spark):
        write_parquet(laid, path, partition_by=("day",), max_records_per_file=max_rows)
    return read_back(spark, path, with_day)


def input_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per input file: rows, time range, and rows that arrived after their own day."""
    prepare(spark)
    events = read_table(spark, root, "play_log").where(F.col("file_path").isNotNull())
    written = F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1)
    file_day = F.when(written != "", F.try_to_timestamp(written, F.lit("yyyy-MM-dd")).cast("date"))
    ts = from_epoch_ms("ts")
    return (events.select("file_path", ts.alias("_t"), file_day.alias("_file_day"))
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("_t").alias("min_ts"),
                 F.max("_t").alias("max_ts"),
                 F.count_if(F.to_date("_t") < F.col("_file_day")).alias("late_rows")))


# ---------------------------------------------------------------- period totals

TOTALS_SCHEMA = "user_id bigint, plays bigint, total_length double, timed_plays bigint"


def period_partials(events: DataFrame) -> DataFrame:
    """Per (period, user): plays, summed length and plays with a length; periods are files."""
    plays = (song_plays(events)
             .select(F.col("file_path").alias("period"), trimmed_bigint("userId").alias("user_id"),
                     "length")
             .where(F.col("user_id").isNotNull()))
    return plays.groupBy("period", "user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("length").alias("total_length"),
        F.count("length").alias("timed_plays"))


def merge_totals(totals: DataFrame | None, period: DataFrame) -> DataFrame:
    """Stored totals plus one period's partials, re-aggregated per user."""
    rows = period.select("user_id", "plays", "total_length", "timed_plays")
    if totals is not None:
        rows = totals.unionByName(rows)
    return rows.groupBy("user_id").agg(
        F.sum("plays").alias("plays"), F.sum("total_length").alias("total_length"),
        F.sum("timed_plays").alias("timed_plays"))


def totals_view(totals: DataFrame) -> DataFrame:
    """Totals with the mean length per timed play."""
    return totals.select("user_id", "plays", "total_length",
                         (F.col("total_length") / F.col("timed_plays")).cast("double").alias("mean_length"))


def period_order(period: Column) -> Column:
    """Sort key of a period named by its file: the date in the name, then the name."""
    written = F.regexp_extract(period, r"(\d{4}-\d{2}-\d{2})[^/]*$", 1)
    return F.struct(F.when(written != "", written), period)


def merge_period_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-user play totals, brought up to date with the periods (input files) not merged yet.

    The totals stored below ``out`` come with the list of periods they contain;
    both are replaced together, so a run that broke off is simply repeated. Only
    new periods are read. They are merged in one pass: per (period, user)
    partials, then a running sum per user over the periods in order, starting
    from the stored totals. The window holds at most one row per period for
    each user, so a user with most of the plays is no larger than any other.
    The totals of users with plays in a period, as they stood after it, are
    stored in that period's partition.
    """
    prepare(spark)
    out = out or run_folder(spark, "merge_period_totals")
    before = current_folder(spark, out)
    stored = spark.read.schema(TOTALS_SCHEMA).parquet(f"{before}/totals") if before else spark.createDataFrame([], TOTALS_SCHEMA)
    merged = spark.read.schema("period string").parquet(f"{before}/periods") if before else spark.createDataFrame([], "period string")
    events = read_table(spark, root, "play_log")
    new = events.select(F.col("file_path").alias("period")).distinct().join(merged, "period", "left_anti")
    names = [r.period for r in new.collect()]  # one row for each new file
    if names:
        partials = period_partials(events.where(F.col("file_path").isin(names)))
        upto = Window.partitionBy("user_id").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
        sums = ["plays", "total_length", "timed_plays"]
        # Stored totals have no period and so come first.
        running = partials.withColumn("_order", period_order(F.col("period"))).unionByName(stored, allowMissingColumns=True).select(
            "period", "user_id", *[F.sum(c).over(upto).alias(c) for c in sums]).where("period is not null")
        write_parquet(cluster_for_write(running, ["period"]), f"{out}/totals_by_period", partition_by=("period",), dynamic_overwrite=True)
        with new_version(spark, out) as folder:
            write_parquet(merge_totals(stored, partials), f"{folder}/totals")
            write_parquet(merged.union(spark.createDataFrame([(n,) for n in names], "period string")).coalesce(1), f"{folder}/periods")
    now = current_folder(spark, out)
    return totals_view(spark.read.schema(TOTALS_SCHEMA).parquet(f"{now}/totals") if now else stored)
