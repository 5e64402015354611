"""The music star schema: plays fact and user, song, artist and time dimensions.

Three variants of one model, differing in how a play finds its song:

* :func:`warehouse_play_star` stages both inputs, then keeps only plays whose
  title and artist name both match the catalogue (several matches, several
  rows) and removes repeated fact rows.
* :func:`row_play_star` keeps every play and looks up at most one song by
  exact title, artist name and duration; ids stay null without a match.
* :func:`lake_play_star` matches the title for the song and the artist name
  for the artist separately and writes a partitioned Parquet lake.

Matching is an equi-join; the catalogue grows far slower than the event
log, and adaptive execution turns the join into a broadcast join whenever
the catalogue side is small at run time, so the log is not shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import trimmed_bigint
from quarry.functions.time import date_parts, from_epoch_ms
from quarry.operators.keyed import first_per_key
from quarry.operators.keys import unique_ids
from quarry.session import prepare
from quarry.sources.files import existing_paths
from quarry.sources.sinks import cluster_for_write, replace_table, replace_tables, write_parquet
from quarry.sources.tables import read_table
from quarry.sources.versions import current_folder, keeps_one_copy, new_version, standing_folder

log = logging.getLogger(__name__)

NEXT_SONG = "NextSong"

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]


def song_plays(events: DataFrame) -> DataFrame:
    """Events that are song plays."""
    return events.where(F.col("page") == NEXT_SONG)


def play_rows(events: DataFrame) -> DataFrame:
    """Plays with the fact's derived columns next to the raw lookup columns."""
    return song_plays(events).select(
        from_epoch_ms("ts").alias("start_time"),
        trimmed_bigint("userId").alias("user_id"),
        "level", "song", "artist", "length",
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"),
        "ts", "itemInSession", "firstName", "lastName", "gender",
    )


# ---------------------------------------------------------------- dimensions

def users_from_plays(events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) over plays with a numeric user id."""
    return (song_plays(events)
            .select(trimmed_bigint("userId").alias("user_id"),
                    F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .where(F.col("user_id").isNotNull())
            .distinct())


def songs_from_catalogue(songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) of catalogue rows with a song id."""
    return (songs.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration")
            .distinct())


def artists_from_catalogue(songs: DataFrame) -> DataFrame:
    """Artists bound by field name (latitude is never swapped with longitude)."""
    return (songs.where(F.col("artist_id").isNotNull())
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def time_rows(start_times: DataFrame) -> DataFrame:
    """One row per distinct ``start_time`` with hour, day, ISO week, month, year, weekday."""
    st = F.col("start_time")
    return (start_times.select("start_time").distinct()
            .select("start_time", *[c.alias(n) for n, c in date_parts(st).items()]))


def user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension: distinct id, names, gender and level over plays with a numeric user id."""
    prepare(spark)
    return users_from_plays(read_table(spark, root, "play_log"))


def song_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension from the catalogue."""
    prepare(spark)
    return songs_from_catalogue(read_table(spark, root, "song_meta"))


def artist_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension from the catalogue, bound by field name."""
    prepare(spark)
    return artists_from_catalogue(read_table(spark, root, "song_meta"))


def time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension: every distinct play start time with its calendar parts."""
    prepare(spark)
    plays = song_plays(read_table(spark, root, "play_log"))
    return time_rows(plays.select(from_epoch_ms("ts").alias("start_time")))


# ---------------------------------------------------------------- warehouse

def warehouse_fact(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Matched plays, distinct over all fact columns, without the generated id."""
    plays = play_rows(events).where(F.col("user_id").isNotNull())
    catalogue = songs.select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                             "song_id", "artist_id")
    matched = plays.join(catalogue, (plays.song == catalogue._title) &
                         (plays.artist == catalogue._artist), "inner")
    return matched.select(*FACT_COLUMNS[1:]).distinct()


@keeps_one_copy
def warehouse_play_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage the log and catalogue, build the star, report every table's row count."""
    prepare(spark)
    staged = replace_tables(spark, {
        "staging_events": (read_table(spark, root, "play_log"), f"{out}/staging_events"),
        "staging_songs": (read_table(spark, root, "song_meta"), f"{out}/staging_songs"),
    })
    events, songs = staged["staging_events"], staged["staging_songs"]

    fact = unique_ids(warehouse_fact(events, songs), "songplay_id").select(*FACT_COLUMNS)
    fact = replace_table(spark, fact, f"{out}/songplays")
    tables = {**staged, "songplays": fact, **replace_tables(spark, {
        "users": (users_from_plays(events), f"{out}/users"),
        "songs": (songs_from_catalogue(songs), f"{out}/songs"),
        "artists": (artists_from_catalogue(songs), f"{out}/artists"),
        "time": (time_rows(fact), f"{out}/time"),
    })}
    for name, rows in row_counts(tables).items():
        log.info("warehouse_play_star: %s has %d rows", name, rows)
    return fact


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one job (one small row per table reaches the driver)."""
    counted = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
               for name, df in tables.items()]
    union = counted[0]
    for part in counted[1:]:
        union = union.unionByName(part)
    return {r.table: r.rows for r in union.collect()}


# ---------------------------------------------------------------- row lookups

def exact_song_lookup(songs: DataFrame) -> DataFrame:
    """One (song_id, artist_id) per exact (title, artist name, duration): the smallest song_id."""
    best = F.min_by(F.struct("song_id", "artist_id"), F.col("song_id"))
    return (songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                        & F.col("duration").isNotNull())
            .groupBy("title", "artist_name", "duration")
            .agg(best.alias("_m"))
            .select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                    F.col("duration").alias("_duration"),
                    F.col("_m.song_id").alias("song_id"), F.col("_m.artist_id").alias("artist_id")))


def looked_up_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play with song and artist ids from an exact three-key match, else nulls."""
    plays = play_rows(events)
    lookup = exact_song_lookup(songs)
    return plays.join(lookup, (plays.song == lookup._title) & (plays.artist == lookup._artist)
                      & (plays.length == lookup._duration), "left")


def last_play_id(spark: SparkSession, folders: Sequence[str]) -> int:
    """The highest play id that earlier runs into ``folders`` gave out; 0 before the first.

    It is noted after each run. A run that failed before that left its ids in the fact.
    """
    paths = existing_paths(spark, [f"{folder}/{name}" for folder in folders for name in ("songplays", "last_ids")])
    found = [spark.read.schema("songplay_id bigint").parquet(p).agg(F.max("songplay_id")).first()[0] for p in paths]
    return max((n for n in found if n is not None), default=0)


def row_play_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Star with one fact row per play; dimensions keep the first row per key.

    A run into the same ``out``, or into the job's standing folder, replaces the tables but uses no play id again.
    """
    prepare(spark)
    if out:
        return _write_row_star(spark, root, out, last_play_id(spark, [out]))
    home = standing_folder(spark, "row_play_star", root)
    with new_version(spark, home) as folder:
        return _write_row_star(spark, root, folder, last_play_id(spark, [folder, current_folder(spark, home) or folder]))


def _write_row_star(spark: SparkSession, root: str, out: str, last_id: int) -> DataFrame:
    events = read_table(spark, root, "play_log")
    songs = read_table(spark, root, "song_meta")

    song_rows = first_per_key(songs.select("song_id", "title", "artist_id", "year", "duration")
                              .where(F.col("song_id").isNotNull()), ["song_id"], ["song_id"])
    artist_rows = first_per_key(
        songs.where(F.col("artist_id").isNotNull())
        .select("artist_id", F.col("artist_name").alias("name"),
                F.col("artist_location").alias("location"),
                F.col("artist_latitude").alias("latitude"),
                F.col("artist_longitude").alias("longitude"), "song_id"),
        ["artist_id"], ["song_id"]).drop("song_id")
    plays = looked_up_plays(events, songs)
    user_rows = first_per_key(
        plays.where(F.col("user_id").isNotNull())
        .select("user_id", F.col("firstName").alias("first_name"),
                F.col("lastName").alias("last_name"), "gender", "level", "ts", "itemInSession"),
        ["user_id"], ["ts", "itemInSession"]).drop("ts", "itemInSession")
    replace_tables(spark, {
        "songs": (song_rows, f"{out}/songs"),
        "artists": (artist_rows, f"{out}/artists"),
        "users": (user_rows, f"{out}/users"),
        "time": (time_rows(plays), f"{out}/time"),
    })

    fact = plays.select(*FACT_COLUMNS[1:]).withColumn(
        "songplay_id", F.monotonically_increasing_id() + F.lit(last_id + 1))
    stored = replace_table(spark, fact.select(*FACT_COLUMNS), f"{out}/songplays")
    write_parquet(stored.agg(F.max("songplay_id").alias("songplay_id")), f"{out}/last_ids", mode="append")
    return stored


def play_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of plays whose exact lookup found an artist."""
    prepare(spark)
    plays = looked_up_plays(read_table(spark, root, "play_log"), read_table(spark, root, "song_meta"))
    agg = plays.agg(F.count(F.lit(1)).alias("plays"), F.count("artist_id").alias("matched"))
    return agg.select("plays", "matched",
                      F.when(F.col("plays") > 0, F.col("matched") / F.col("plays"))
                      .cast("double").alias("match_rate"))


# ---------------------------------------------------------------- lake

def lake_fact(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays matched to songs by title and to artists by name, with year and month."""
    plays = play_rows(events).where(F.col("user_id").isNotNull())
    by_title = songs.select(F.col("title").alias("_title"), "song_id")
    by_name = songs.select(F.col("artist_id"), F.col("artist_name").alias("_artist")).distinct()
    joined = (plays.join(by_title, plays.song == by_title._title, "inner")
              .join(by_name, plays.artist == by_name._artist, "inner"))
    return joined.select(*FACT_COLUMNS[1:],
                         F.year("start_time").alias("year"), F.month("start_time").alias("month"))


@keeps_one_copy
def lake_play_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the star as a partitioned Parquet lake and return the plays read back."""
    prepare(spark)
    events = read_table(spark, root, "play_log")  # declared schemas, no inference
    songs = read_table(spark, root, "song_meta")

    fact = unique_ids(lake_fact(events, songs), "songplay_id").select(
        *FACT_COLUMNS, "year", "month")
    # Cluster by day with a salt: each task writes into few month folders, and a
    # busy day is still split over several tasks. No sampling pass is needed,
    # which for a range partitioning would run the join twice.
    fact = cluster_for_write(fact, ["year", "month", F.dayofmonth("start_time")])
    cores = spark.sparkContext.defaultParallelism
    written = replace_tables(spark, {
        # Explicit writer counts so adaptive execution does not merge a small
        # table into one task that would then create every folder by itself;
        # range partitioning splits an artist with many songs over several tasks.
        "songs": (songs_from_catalogue(songs).repartitionByRange(cores, "year", "artist_id", "song_id"),
                  f"{out}/songs"),
        "artists": (artists_from_catalogue(songs), f"{out}/artists"),
        "users": (users_from_plays(events), f"{out}/users"),
        "songplays": (fact, f"{out}/songplays"),
    }, partition_by={"songs": ("year", "artist_id"), "songplays": ("year", "month")})
    plays = written["songplays"]
    time = time_rows(plays).repartitionByRange(cores, "year", "month", "start_time")
    replace_table(spark, time, f"{out}/time", ("year", "month"))
    return plays


# ---------------------------------------------------------------- reference SQL
# The same results stated in plain SQL over the input tables, used to test the
# plans above. Jobs whose rows carry generated ids have none.

USER_ID_SQL = "TRY_CAST(trim(userId) AS BIGINT)"

USER_DIMENSION_SQL = f"""
SELECT DISTINCT {USER_ID_SQL} AS user_id, firstName AS first_name, lastName AS last_name,
       gender, level
FROM play_log WHERE page = 'NextSong' AND {USER_ID_SQL} IS NOT NULL
"""

SONG_DIMENSION_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_meta WHERE song_id IS NOT NULL
"""

ARTIST_DIMENSION_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_meta WHERE artist_id IS NOT NULL
"""

TIME_DIMENSION_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM play_log WHERE page = 'NextSong')
"""

PLAY_MATCH_RATE_SQL = """
WITH lookup AS (
  SELECT title, artist_name, duration, arg_min(artist_id, song_id) AS artist_id
  FROM song_meta
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration
), plays AS (
  SELECT l.artist_id FROM play_log p
  LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
  WHERE p.page = 'NextSong'
)
SELECT count(*) AS plays, count(artist_id) AS matched,
       CASE WHEN count(*) > 0 THEN count(artist_id) / count(*) END AS match_rate
FROM plays
"""

# Fact rows of the three stars without their generated ids.

WAREHOUSE_PLAY_FACT_SQL = f"""
SELECT DISTINCT epoch_ms(p.ts) AS start_time, TRY_CAST(trim(p.userId) AS BIGINT) AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM play_log p JOIN song_meta s ON p.song = s.title AND p.artist = s.artist_name
WHERE p.page = 'NextSong' AND {USER_ID_SQL.replace('userId', 'p.userId')} IS NOT NULL
"""

ROW_PLAY_FACT_SQL = """
WITH lookup AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
  FROM song_meta
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration
)
SELECT epoch_ms(p.ts) AS start_time, TRY_CAST(trim(p.userId) AS BIGINT) AS user_id, p.level,
       l.song_id, l.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM play_log p
LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
WHERE p.page = 'NextSong'
"""

LAKE_PLAY_FACT_SQL = """
SELECT epoch_ms(p.ts) AS start_time, TRY_CAST(trim(p.userId) AS BIGINT) AS user_id, p.level,
       s.song_id, a.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM play_log p
JOIN song_meta s ON p.song = s.title
JOIN (SELECT DISTINCT artist_id, artist_name FROM song_meta) a ON p.artist = a.artist_name
WHERE p.page = 'NextSong' AND TRY_CAST(trim(p.userId) AS BIGINT) IS NOT NULL
"""
