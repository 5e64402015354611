"""Query-first tables and keyed user tables built from the event log.

Each query table answers one access path with no joins: one row per key,
the last write winning, laid out range-partitioned on the partition key and
sorted by the clustering columns so a lookup by key reads few files (Parquet
min/max statistics skip the rest). Loads are upserts, so loading the same
events twice, or in several batches, leaves the same table.

The users tables show the two keyed-load rules: upsert (the latest event
decides) and insert-if-absent (the first event decides, later ones never
overwrite).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import not_blank, trimmed_bigint
from quarry.operators.keyed import first_per_key, insert_if_absent, upsert_latest
from quarry.plans.music_star import song_plays
from quarry.session import prepare, run_folder
from quarry.sources.files import existing_paths
from quarry.sources.sinks import read_back, write_parquet
from quarry.sources.tables import read_table
from quarry.sources.versions import keeps_one_copy

# Last-write-wins order shared by the query tables.
WRITE_ORDER = ["_ts", "_file_path", "_user_text", "_song", "_artist", "_length"]


def _with_write_order(events: DataFrame) -> DataFrame:
    return events.select(
        "*",
        F.col("ts").alias("_ts"), F.col("file_path").alias("_file_path"),
        F.col("userId").alias("_user_text"), F.col("song").alias("_song"),
        F.col("artist").alias("_artist"), F.col("length").alias("_length"),
    )


def load_query_table(target: DataFrame | None, batch: DataFrame, key: Sequence[str],
                     values: Sequence[Column]) -> DataFrame:
    """Upsert ``batch`` events into ``target`` (or a new table), last write winning."""
    rows = _with_write_order(batch).select(*[F.col(k) for k in key], *values, *WRITE_ORDER)
    if target is not None:
        rows = target.unionByName(rows)
    # Rows tied on the write order are told apart by their values (nulls lowest),
    # so the winner never depends on the order rows arrive in.
    value_names = [c for c in rows.columns if c not in key and c not in WRITE_ORDER]
    return upsert_latest(None, rows, key, WRITE_ORDER + value_names)


def write_query_table(spark: SparkSession, table: DataFrame, path: str,
                      partition_key: Sequence[str], clustering: Sequence[str]) -> DataFrame:
    """Write range-partitioned and sorted on the partition key, then the clustering columns.

    Ranging on the clustering columns too lets a partition key with very many
    rows span several files instead of one task; each file still covers one
    contiguous key range, so a lookup reads only the files whose range holds it.
    """
    laid = (table.repartitionByRange(*partition_key, *clustering)
            .sortWithinPartitions(*partition_key, *clustering))
    write_parquet(laid, path)
    return read_back(spark, path, table)


def lookup(table: DataFrame, clustering: Sequence[str], **key) -> DataFrame:
    """Rows of a query table for a full partition key (and any clustering prefix), in order."""
    cond = F.lit(True)
    for name, value in key.items():
        cond = cond & (F.col(name) == F.lit(value))
    return table.where(cond).orderBy(*clustering)


def _finish(spark, table, out, name, partition_key, clustering):
    return write_query_table(spark, table.drop(*WRITE_ORDER), f"{out}/{name}",
                             partition_key, clustering)


@keeps_one_copy
def session_item_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Artist, title and length per (session, item position)."""
    prepare(spark)
    events = read_table(spark, root, "play_log")
    batch = events.where(not_blank("artist")).withColumnsRenamed(
        {"sessionId": "session_id", "itemInSession": "item_in_session"})
    table = load_query_table(None, batch, ["session_id", "item_in_session"],
                             [F.col("artist"), F.col("song").alias("song_title"),
                              F.col("length").alias("song_length")])
    return _finish(spark, table, out, "session_songs", ["session_id"], ["item_in_session"])


@keeps_one_copy
def user_session_playlist(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Artist, song and user name per (user, session, item position)."""
    prepare(spark)
    events = read_table(spark, root, "play_log")
    batch = (events.where(not_blank("artist"))
             .withColumn("user_id", trimmed_bigint("userId"))
             .where(F.col("user_id").isNotNull())
             .withColumnsRenamed({"sessionId": "session_id", "itemInSession": "item_in_session"}))
    key, names = ["user_id", "session_id", "item_in_session"], ["first_name", "last_name"]
    table = load_query_table(None, batch, key, [F.col("firstName").alias("first_name"),
                                                F.col("lastName").alias("last_name")])
    # The write order already holds artist and song, so they aren't shuffled a second time as values.
    table = table.select(*key, F.col("_artist").alias("artist"), F.col("_song").alias("song"), *names, *WRITE_ORDER)
    return _finish(spark, table, out, "user_songs", ["user_id", "session_id"], ["item_in_session"])


@keeps_one_copy
def song_listener_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per (song title, listener) with the listener's name."""
    prepare(spark)
    events = read_table(spark, root, "play_log")
    batch = (events.where(not_blank("artist") & F.col("song").isNotNull())
             .withColumn("user_id", trimmed_bigint("userId"))
             .where(F.col("user_id").isNotNull())
             .withColumn("song_key", F.col("song")))
    table = load_query_table(None, batch, ["song_key", "user_id"],
                             [F.col("firstName").alias("first_name"),
                              F.col("lastName").alias("last_name")])
    table = table.withColumnRenamed("song_key", "song")
    return _finish(spark, table, out, "app_history", ["song"], ["user_id"])


@keeps_one_copy
def song_library_lookup(spark: SparkSession, root: str, out: str | None = None, year: int = 1970,
                        artist: str | None = None, title: str | None = None) -> DataFrame:
    """Songs of one year, optionally of one artist or title, from a library table keyed by year."""
    prepare(spark)
    songs = read_table(spark, root, "song_meta").where(F.col("song_id").isNotNull()).select(
        "year", "artist_name", "title", "song_id", F.col("artist_location").alias("location"))
    songs = first_per_key(songs, ["song_id"], ["year", "artist_name", "title", "location"])
    clustering = ["artist_name", "title", "song_id"]
    library = write_query_table(spark, songs, f"{out}/song_library", ["year"], clustering)
    given = {"artist_name": artist, "title": title}
    return lookup(library, clustering, year=year, **{k: v for k, v in given.items() if v is not None})


# ---------------------------------------------------------------- users tables

USER_VALUES = ["first_name", "last_name", "gender", "level"]


def user_play_rows(events: DataFrame) -> DataFrame:
    """Plays with a numeric user id, carrying the attributes and the ordering columns."""
    return (song_plays(events)
            .select(trimmed_bigint("userId").alias("user_id"),
                    F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                    "gender", "level", "ts", "itemInSession", "sessionId")
            .where(F.col("user_id").isNotNull()))


def upsert_users(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Users table after applying ``batch`` plays: the latest play decides (ordering kept)."""
    rows = batch.select("user_id", *USER_VALUES, F.col("ts").alias("_ts"),
                        F.col("itemInSession").alias("_item"), F.col("sessionId").alias("_session"),
                        F.col("level").alias("_level"))
    return upsert_latest(target, rows, ["user_id"], ["_ts", "_item", "_session", "_level", *USER_VALUES])


def users_to_append(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Users of ``batch`` not yet in ``target``, each from its first play."""
    rows = batch.select("user_id", *USER_VALUES, F.col("ts").alias("_ts"),
                        F.col("itemInSession").alias("_item"), F.col("sessionId").alias("_session"),
                        F.col("level").alias("_level"))
    return insert_if_absent(target, rows, ["user_id"], ["_ts", "_item", "_session", "_level", *USER_VALUES])


def user_latest_level(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Users table replaced by key from all plays; the latest play decides."""
    prepare(spark)
    out = out or run_folder(spark, "user_latest_level")
    table = upsert_users(None, user_play_rows(read_table(spark, root, "play_log")))
    write_parquet(table, f"{out}/users")
    return read_back(spark, f"{out}/users", table).select("user_id", *USER_VALUES)


def user_first_seen(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Users table loaded insert-if-absent from all plays; the first play decides.

    Users already stored below ``out`` stay as they are.
    """
    prepare(spark)
    out = out or run_folder(spark, "user_first_seen")
    stored = spark.read.parquet(f"{out}/users") if existing_paths(spark, [f"{out}/users"]) else None
    fresh = users_to_append(stored, user_play_rows(read_table(spark, root, "play_log")))
    write_parquet(fresh, f"{out}/users", mode="append")
    return read_back(spark, f"{out}/users", fresh).select("user_id", *USER_VALUES)


# ---------------------------------------------------------------- reference SQL

_LAST_WRITE = ("ts DESC, file_path DESC, userId DESC, song DESC NULLS LAST, "
               "artist DESC NULLS LAST, length DESC NULLS LAST")

SESSION_ITEM_TABLE_SQL = f"""
SELECT session_id, item_in_session, artist, song_title, song_length FROM (
  SELECT sessionId AS session_id, itemInSession AS item_in_session, artist,
         song AS song_title, length AS song_length,
         row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY {_LAST_WRITE}) AS rn
  FROM play_log WHERE artist IS NOT NULL AND artist <> '')
WHERE rn = 1
"""

USER_SESSION_PLAYLIST_SQL = f"""
SELECT user_id, session_id, item_in_session, artist, song, first_name, last_name FROM (
  SELECT TRY_CAST(trim(userId) AS BIGINT) AS user_id, sessionId AS session_id,
         itemInSession AS item_in_session, artist, song, firstName AS first_name,
         lastName AS last_name,
         row_number() OVER (PARTITION BY TRY_CAST(trim(userId) AS BIGINT), sessionId, itemInSession
                            ORDER BY {_LAST_WRITE}, firstName DESC NULLS LAST,
                                     lastName DESC NULLS LAST) AS rn
  FROM play_log
  WHERE artist IS NOT NULL AND artist <> '' AND TRY_CAST(trim(userId) AS BIGINT) IS NOT NULL)
WHERE rn = 1
"""

SONG_LISTENER_TABLE_SQL = f"""
SELECT song, user_id, first_name, last_name FROM (
  SELECT song, TRY_CAST(trim(userId) AS BIGINT) AS user_id, firstName AS first_name,
         lastName AS last_name,
         row_number() OVER (PARTITION BY song, TRY_CAST(trim(userId) AS BIGINT)
                            ORDER BY {_LAST_WRITE}, firstName DESC NULLS LAST,
                                     lastName DESC NULLS LAST) AS rn
  FROM play_log
  WHERE artist IS NOT NULL AND artist <> '' AND song IS NOT NULL
    AND TRY_CAST(trim(userId) AS BIGINT) IS NOT NULL)
WHERE rn = 1
"""


SONG_LIBRARY_LOOKUP_SQL = """
SELECT year, artist_name, title, song_id, artist_location AS location FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY year NULLS FIRST, artist_name NULLS FIRST,
                               title NULLS FIRST, artist_location NULLS FIRST) AS rn
  FROM song_meta WHERE song_id IS NOT NULL)
WHERE rn = 1 AND year = 1970
ORDER BY artist_name NULLS FIRST, title NULLS FIRST, song_id
"""


def _users_sql(direction: str) -> str:
    return f"""
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT TRY_CAST(trim(userId) AS BIGINT) AS user_id, firstName AS first_name,
         lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY TRY_CAST(trim(userId) AS BIGINT)
                            ORDER BY ts {direction}, itemInSession {direction},
                                     sessionId {direction}, level {direction},
                                     firstName {direction}, lastName {direction},
                                     gender {direction}) AS rn
  FROM play_log WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS BIGINT) IS NOT NULL)
WHERE rn = 1
"""


USER_LATEST_LEVEL_SQL = _users_sql("DESC NULLS LAST")
USER_FIRST_SEEN_SQL = _users_sql("ASC NULLS FIRST")
