"""The users dimension with history: one dated row for each stretch on one subscription level.

Plays can arrive days late, and a late play may split a stored stretch or join
two. Stretches alone don't tell where to split, so the order keys of all plays are
kept beside them, in one folder for each day. An update adds the keys it hasn't
seen, works out anew only the days it touched, and links all days to stretches.

Each day is worked out in hours, and only plays at which the level changes within
an hour (and the first of each hour) go on to the next step. A user with much of
the log so never fills a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import trimmed_bigint
from quarry.plans.music_star import song_plays
from quarry.session import prepare, run_folder
from quarry.sources.files import existing_paths
from quarry.sources.sinks import cluster_for_write, write_parquet
from quarry.sources.tables import read_table
from quarry.sources.versions import current_folder, new_version

ORDER = ["ts", "itemInSession", "sessionId", "level"]
PLAYS = "user_id bigint, ts bigint, itemInSession int, sessionId bigint, level string, day date"
HISTORY = "user_id bigint, span int, level string, start_time timestamp, end_time timestamp, is_current boolean"
HOUR_MS = 3_600_000


def play_keys(events: DataFrame) -> DataFrame:
    """User, order key and day of each distinct play with a numeric user id."""
    plays = song_plays(events).select(trimmed_bigint("userId").alias("user_id"), *ORDER)
    return plays.where("user_id is not null").distinct().withColumn("day", F.to_date(F.timestamp_millis("ts")))


def _level_changes(plays: DataFrame, group: Sequence[str | Column]) -> DataFrame:
    """The first play of each group, and those on another level than the play before."""
    in_order = Window.partitionBy("user_id", *group).orderBy(*ORDER)
    before = F.lag(F.struct("level")).over(in_order)
    return plays.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("_before.level").eqNullSafe(F.col("level"))).drop("_before")


def level_spans(changes: DataFrame) -> DataFrame:
    """Numbered stretches from plays that include every change of level."""
    in_order = Window.partitionBy("user_id").orderBy(*ORDER)
    starts = _level_changes(changes, [])
    return starts.select(
        "user_id", F.row_number().over(in_order).alias("span"), "level", F.timestamp_millis("ts").alias("start_time"),
        F.timestamp_millis(F.lead("ts").over(in_order)).alias("end_time"), F.lead("ts").over(in_order).isNull().alias("is_current"))


def update_level_history(spark: SparkSession, events: DataFrame, home: str) -> DataFrame:
    """Bring the history below ``home`` up to date with newly arrived ``events`` and return it.

    Files can come in any order, together or more than once. A run that broke off is made good by running it again.
    """
    new = play_keys(events)
    days = [r.day for r in new.select("day").distinct().collect()]  # one row for each day
    plays, changes = f"{home}/plays", f"{home}/level_changes"
    if days:
        if existing_paths(spark, [plays]):
            stored = spark.read.schema(PLAYS).parquet(plays).where(F.col("day").isin(days))
            keys = [new[c].eqNullSafe(stored[c]) for c in new.columns]
            new = new.join(stored, keys, "left_anti")
        write_parquet(cluster_for_write(new, ["day"]), plays, mode="append", partition_by=["day"])
        touched = spark.read.schema(PLAYS).parquet(plays).where(F.col("day").isin(days))
        hourly = _level_changes(touched.distinct(), ["day", F.floor(F.col("ts") / HOUR_MS)])
        write_parquet(cluster_for_write(hourly, ["day"]), changes, partition_by=["day"], dynamic_overwrite=True)
    known = spark.read.schema(PLAYS).parquet(changes) if existing_paths(spark, [changes]) else spark.createDataFrame([], PLAYS)
    with new_version(spark, f"{home}/history") as folder:
        write_parquet(level_spans(known), folder)
    return level_history(spark, home)


def level_history(spark: SparkSession, home: str) -> DataFrame:
    """The history stored below ``home``."""
    return spark.read.schema(HISTORY).parquet(current_folder(spark, f"{home}/history"))


def user_level_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the whole play log into the history below ``out``."""
    prepare(spark)
    return update_level_history(spark, read_table(spark, root, "play_log"), out or run_folder(spark, "user_level_history"))


USER_LEVEL_HISTORY_SQL = """
WITH plays AS (
  SELECT DISTINCT TRY_CAST(trim(userId) AS BIGINT) AS user_id, ts, itemInSession, sessionId, level
  FROM play_log WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS BIGINT) IS NOT NULL
), marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(level) OVER w IS DISTINCT FROM level AS starts FROM plays
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, itemInSession, sessionId, level NULLS FIRST)
), numbered AS (
  SELECT *, row_number() OVER w AS span, lead(ts) OVER w AS next_ts FROM marked WHERE starts
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, itemInSession, sessionId, level NULLS FIRST)
)
SELECT user_id, CAST(span AS INTEGER) AS span, level, epoch_ms(ts) AS start_time, epoch_ms(next_ts) AS end_time,
       next_ts IS NULL AS is_current
FROM numbered
"""
