"""Clickstream analysis over the event log.

Counts and distinct counts are hash aggregates with map-side partial
aggregation, so hot users and hot artists are pre-reduced in every task.
The per-user phase labels use :func:`quarry.operators.running.suffix_count`,
which never puts one user's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import trimmed_bigint
from quarry.functions.time import from_epoch_ms
from quarry.operators.running import suffix_count, suffix_sum
from quarry.plans.music_star import exact_song_lookup, song_plays
from quarry.session import prepare
from quarry.sources.tables import read_table

DOWNGRADE = "Submit Downgrade"
HOME = "Home"


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC hour of day, in hour order."""
    prepare(spark)
    plays = song_plays(read_table(spark, root, "play_log"))
    return (plays.groupBy(F.hour(from_epoch_ms("ts")).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"))
            .orderBy("hour"))


def busy_hours(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners for every weekday and UTC hour, weeks pooled."""
    prepare(spark)
    at = from_epoch_ms("ts")
    return (song_plays(read_table(spark, root, "play_log"))
            .groupBy(F.date_format(at, "EEEE").alias("weekday"), F.hour(at).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(trimmed_bigint("userId")).alias("listeners")))


def unmatched_songs(spark: SparkSession, root: str) -> DataFrame:
    """Played songs that the exact catalogue lookup misses, with the catalogue song probably meant.

    The probable song has the same title and artist once letter case and
    surrounding white space are ignored.
    """
    prepare(spark)
    catalogue = read_table(spark, root, "song_meta")
    known = exact_song_lookup(catalogue).select("_title", "_artist", "_duration")
    plays = song_plays(read_table(spark, root, "play_log")).select("artist", "song", "length")
    missed = plays.join(known, (plays.song == known._title) & (plays.artist == known._artist)
                        & (plays.length == known._duration), "left_anti")
    missed = missed.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))

    def plain(name: str) -> Column:
        return F.btrim(F.lower(name), F.lit(" \t\n\v\f\r"))

    likely = (catalogue.groupBy(plain("title").alias("_song"), plain("artist_name").alias("_artist"))
              .agg(F.min("song_id").alias("likely_song_id")))
    return (missed.join(likely, (plain("song") == likely._song) & (plain("artist") == likely._artist), "left")
            .select("artist", "song", "plays", "likely_song_id"))


def downgrade_phases(spark: SparkSession, root: str, bucket_ms: int = 3_600_000) -> DataFrame:
    """Each event labelled with the number of the user's downgrades at or after it."""
    prepare(spark)
    events = read_table(spark, root, "play_log").where(
        F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & (F.col("userId") != ""))
    rows = events.select(F.col("userId").alias("user_id"), "ts", "page", "level")
    return suffix_count(rows, ["user_id"], "ts", F.col("page") == DOWNGRADE, "phase",
                        bucket=bucket_ms).select("user_id", "ts", "page", "level", "phase")


def plays_between_home_visits(spark: SparkSession, root: str, bucket_ms: int = 3_600_000) -> DataFrame:
    """Mean number of plays per stretch between a user's home-page visits."""
    prepare(spark)
    rows = (read_table(spark, root, "play_log")
            .where(F.col("page").isin("NextSong", HOME))
            .select("userId", "ts", "page"))
    periods = suffix_count(rows, ["userId"], "ts", F.col("page") == HOME, "period", bucket=bucket_ms)
    per_stretch = (periods.where(F.col("page") == "NextSong")
                   .groupBy("userId", "period").agg(F.count(F.lit(1)).alias("plays")))
    return per_stretch.agg(F.avg(F.col("plays").cast("double")).alias("avg_plays"))


def top_artist(spark: SparkSession, root: str) -> DataFrame:
    """The most-logged artist, with every artist tied with it."""
    prepare(spark)
    counts = (read_table(spark, root, "play_log").where(F.col("artist").isNotNull())
              .groupBy("artist").agg(F.count(F.lit(1)).alias("plays")))
    best = counts.agg(F.max("plays").alias("_best"))
    # One row: broadcasting it is bounded by construction.
    return counts.join(F.broadcast(best), F.col("plays") == F.col("_best")).select("artist", "plays")


def listeners_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Distinct numeric user ids seen with each gender value."""
    prepare(spark)
    events = read_table(spark, root, "play_log").select(
        "gender", trimmed_bigint("userId").alias("user_id")).where(F.col("user_id").isNotNull())
    return events.groupBy("gender").agg(F.count_distinct("user_id").alias("users"))


def pages_unseen_by_guests(spark: SparkSession, root: str) -> DataFrame:
    """Pages never reached by a logged-out visitor (empty user id)."""
    prepare(spark)
    events = read_table(spark, root, "play_log")
    pages = events.where(F.col("page").isNotNull()).select("page").distinct()
    guest = events.where(F.col("userId") == "").select("page").distinct()
    return pages.join(guest, "page", "left_anti")


def length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of logged song lengths."""
    prepare(spark)
    lengths = read_table(spark, root, "play_log").where(F.col("length").isNotNull())
    return lengths.agg(
        F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean"),
        F.stddev_samp("length").alias("stddev"), F.min("length").alias("min"),
        F.max("length").alias("max"))


def song_play_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Plays per exact song title."""
    prepare(spark)
    plays = song_plays(read_table(spark, root, "play_log")).where(F.col("song").isNotNull())
    return plays.groupBy("song").agg(F.count(F.lit(1)).alias("plays"))


def approx_daily_listeners(spark: SparkSession, root: str, rsd: float = 0.01,
                           exact_below: int = 100) -> DataFrame:
    """Estimated distinct listeners per UTC day, exact for small days.

    A HyperLogLog++ sketch per day (relative standard deviation ``rsd``)
    merges map-side, so the cost does not grow with the number of distinct
    users. Days whose estimate is small (under twice ``exact_below``) are then
    counted exactly from the plays of those days only, which guarantees
    exact answers for small days.
    """
    prepare(spark)
    plays = (song_plays(read_table(spark, root, "play_log"))
             .select(F.to_date(from_epoch_ms("ts")).alias("day"),
                     trimmed_bigint("userId").alias("user_id"))
             .where(F.col("user_id").isNotNull()))
    # One row per day: stored once so both uses below read it instead of re-scanning the log.
    estimate = (plays.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("_est"))
                .checkpoint(eager=True))
    small_days = estimate.where(F.col("_est") < 2 * exact_below).select("day")
    exact = (plays.join(small_days, "day", "left_semi")
             .groupBy("day").agg(F.count_distinct("user_id").alias("_exact")))
    return (estimate.join(exact, "day", "left")
            .select("day", F.coalesce(F.col("_exact"), F.col("_est")).cast("double")
                    .alias("approx_listeners")))


# ---------------------------------------------------------------- reference SQL

PLAYS_BY_HOUR_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, count(*) AS plays
FROM play_log WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""

DOWNGRADE_PHASES_SQL = """
SELECT userId AS user_id, ts, page, level,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
         PARTITION BY userId ORDER BY ts DESC
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM play_log WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND userId <> ''
"""

PLAYS_BETWEEN_HOME_VISITS_SQL = """
WITH r AS (
  SELECT userId, page,
         sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
           PARTITION BY userId ORDER BY ts DESC
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM play_log WHERE page IN ('NextSong', 'Home')
), g AS (SELECT userId, period, count(*) AS n FROM r WHERE page = 'NextSong' GROUP BY 1, 2)
SELECT avg(n) AS avg_plays FROM g
"""

TOP_ARTIST_SQL = """
WITH c AS (SELECT artist, count(*) AS plays FROM play_log WHERE artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT max(plays) FROM c)
"""

LISTENERS_BY_GENDER_SQL = """
SELECT gender, count(DISTINCT uid) AS users
FROM (SELECT gender, TRY_CAST(trim(userId) AS BIGINT) AS uid FROM play_log)
WHERE uid IS NOT NULL GROUP BY gender
"""

PAGES_UNSEEN_BY_GUESTS_SQL = """
SELECT DISTINCT page FROM play_log p
WHERE page IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM play_log g WHERE g.userId = '' AND g.page = p.page)
"""

LENGTH_PROFILE_SQL = """
SELECT count(*) AS n, avg(length) AS mean, stddev_samp(length) AS stddev,
       min(length) AS min, max(length) AS max
FROM play_log WHERE length IS NOT NULL
"""

SONG_PLAY_FREQUENCY_SQL = """
SELECT song, count(*) AS plays FROM play_log
WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song
"""

# Exact distinct counts: equal to the estimates on days small enough to be counted exactly.
APPROX_DAILY_LISTENERS_SQL = """
SELECT day, CAST(count(DISTINCT uid) AS DOUBLE) AS approx_listeners FROM (
  SELECT CAST(epoch_ms(ts) AS DATE) AS day, TRY_CAST(trim(userId) AS BIGINT) AS uid
  FROM play_log WHERE page = 'NextSong')
WHERE uid IS NOT NULL GROUP BY day
"""


def user_running_plays(spark: SparkSession, root: str, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per user, each play with the number of that user's plays from it onwards (newest first).

    Plays sharing a timestamp are counted one by one, in session and item
    order (a ROWS frame); repeated rows count each time.
    """
    prepare(spark)
    plays = song_plays(read_table(spark, root, "play_log")).select(
        F.col("userId").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"))
    counted = suffix_sum(plays, ["user_id"], "ts", F.lit(1), "plays_from_here", bucket=bucket_ms,
                         frame="rows", tie_breaker=["session_id", "item_in_session"])
    return counted.select("user_id", "ts", "session_id", "item_in_session",
                          F.col("plays_from_here").cast("bigint").alias("plays_from_here"))


USER_RUNNING_PLAYS_SQL = """
SELECT userId AS user_id, ts, sessionId AS session_id, itemInSession AS item_in_session,
       count(*) OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS plays_from_here
FROM play_log WHERE page = 'NextSong'
"""

BUSY_HOURS_SQL = """
SELECT dayname(epoch_ms(ts)) AS weekday, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT TRY_CAST(trim(userId) AS BIGINT)) AS listeners
FROM play_log WHERE page = 'NextSong' GROUP BY 1, 2
"""

UNMATCHED_SONGS_SQL = """
WITH missed AS (
  SELECT artist, song, count(*) AS plays FROM play_log p
  WHERE page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM song_meta s WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
  GROUP BY artist, song
), likely AS (
  SELECT trim(lower(title)) AS t, trim(lower(artist_name)) AS a, min(song_id) AS likely_song_id
  FROM song_meta GROUP BY 1, 2
)
SELECT artist, song, plays, likely_song_id FROM missed
LEFT JOIN likely ON t = trim(lower(song)) AND a = trim(lower(artist))
"""
