"""Streaming loads of the event log with Structured Streaming.

Both jobs read arriving log files as a stream with a declared schema and
keep their progress in a checkpoint folder under the run folder, so a job
restarted with the same ``out`` resumes after the last committed batch:
no input row is lost or read twice.

Sinks are written with ``foreachBatch``. A batch may be replayed after a
failure, so each batch writes its own folder in overwrite mode, keyed by
the batch id: a replay replaces the earlier attempt instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import trimmed_bigint
from quarry.functions.time import from_epoch_ms, from_epoch_ms_whole_seconds
from quarry.operators import quality as q
from quarry.plans.music_star import (artists_from_catalogue, song_plays, songs_from_catalogue, time_rows,
                                     users_from_plays)
from quarry.session import prepare, run_folder
from quarry.sources.files import existing_paths
from quarry.sources.sinks import replace_tables, write_all
from quarry.sources.tables import SCHEMAS, read_table, table_path

HOURLY_INPUT_COLUMNS = ["page", "ts", "userId", "firstName", "lastName", "gender", "level", "song", "artist",
                        "length", "sessionId", "location", "userAgent"]
HOURLY_FACT_COLUMNS = ["playid", "start_time", "userid", "level", "song_id", "artist_id",
                       "sessionid", "location", "user_agent"]


def read_log_stream(spark: SparkSession, root: str, source: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """The event log as a stream: ``source`` folder of Parquet files, or the data set's table."""
    reader = spark.readStream.schema(SCHEMAS["play_log"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if source is None:
        path = table_path(root, "play_log")
        if _is_single_file(spark, path):
            # A file stream reads folders: stream the parent, admitting only this file.
            folder, name = path.rsplit("/", 1)
            return reader.option("pathGlobFilter", name).parquet(folder)
        source = path
    return reader.parquet(source)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder (a listing; no file is read)."""
    listed = [r.path for r in spark.read.format("binaryFile").load(path).select("path").limit(2).collect()]
    return len(listed) == 1 and listed[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def _batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows every micro-batch wrote below ``path``; empty when no batch ran yet."""
    if not existing_paths(spark, [path]):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _whole_second_match(songs: DataFrame) -> DataFrame:
    return songs.select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                        F.round("duration", 0).alias("_seconds"), "song_id", "artist_id")


def hourly_fact(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays with an MD5 play id and every catalogue match in whole seconds (left join)."""
    plays = events.where(F.col("page") == "NextSong")
    start = from_epoch_ms_whole_seconds("ts")
    lookup = _whole_second_match(songs)
    joined = plays.join(lookup, (plays.song == lookup._title) & (plays.artist == lookup._artist)
                        & (F.round(plays.length, 0) == lookup._seconds), "left")
    return joined.select(
        F.md5(F.concat(F.col("sessionId").cast("string"),
                       F.date_format(start, "yyyy-MM-dd HH:mm:ss"))).alias("playid"),
        start.alias("start_time"),
        trimmed_bigint("userId").alias("userid"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("sessionid"), "location",
        F.col("userAgent").alias("user_agent"))


def hourly_play_load(spark: SparkSession, root: str, out: str | None = None,
                     source: str | None = None, files_per_batch: int = 1000,
                     raise_on_empty: bool = True) -> DataFrame:
    """Append arriving plays to the fact, reload the dimensions, check no table is empty.

    Each micro-batch writes its fact rows plus its distinct user rows and
    start times, each into a folder named by the batch id. The users and
    time dimensions are then truncated and reloaded from those accumulated
    rows rather than from the whole event log, so an hourly run reads what
    arrived, not everything that ever arrived. Run again with the same
    ``out`` to pick up files that arrived since. A backlog is worked off
    ``files_per_batch`` files at a time.
    """
    prepare(spark)
    out = out or run_folder(spark, "hourly_play_load")
    songs = read_table(spark, root, "song_meta")
    stream = read_log_stream(spark, root, source, files_per_batch)

    def load_batch(events: DataFrame, batch_id: int) -> None:
        events = song_plays(events.select(*HOURLY_INPUT_COLUMNS)).persist()
        fact = hourly_fact(events, songs)
        # The first write fills the cache. Writes started together would find it empty, and
        # executors would each read the arrived files again.
        write_all([(fact, f"{out}/songplays/batch={batch_id}")])
        write_all([
            (users_from_plays(events), f"{out}/user_rows/batch={batch_id}"),
            (fact.select("start_time").where(F.col("start_time").isNotNull()).distinct(),
             f"{out}/start_times/batch={batch_id}"),
        ])
        events.unpersist()

    query = (stream.writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", f"{out}/_progress/songplays")
             .trigger(availableNow=True).start())
    query.awaitTermination()

    fact_schema = hourly_fact(spark.createDataFrame([], SCHEMAS["play_log"]), songs).schema
    stored = _batches(spark, f"{out}/songplays", fact_schema).select(*HOURLY_FACT_COLUMNS)
    user_rows = _batches(spark, f"{out}/user_rows", T.StructType.fromDDL(
        "user_id bigint, first_name string, last_name string, gender string, level string")).select(
        "user_id", "first_name", "last_name", "gender", "level")
    start_times = _batches(spark, f"{out}/start_times", T.StructType.fromDDL("start_time timestamp")).select(
        "start_time")
    dims = replace_tables(spark, {
        "users": (user_rows.distinct(), f"{out}/users"),
        "songs": (songs_from_catalogue(songs), f"{out}/songs"),
        "artists": (artists_from_catalogue(songs), f"{out}/artists"),
        "time": (time_rows(start_times), f"{out}/time"),
    })
    # One row shows that a table isn't empty; counting would open every file ever stored.
    gates = q.union_checks([q.has_rows(name, df.limit(1)) for name, df in {"songplays": stored, **dims}.items()])
    if raise_on_empty:
        q.enforce(gates, "hourly_play_load gate")
    return stored


def play_interval_counts(spark: SparkSession, root: str, out: str | None = None,
                         source: str | None = None, files_per_batch: int | None = None,
                         width: str = "1 hour") -> DataFrame:
    """Plays per hourly window, kept current as files arrive, however late a row is.

    Each batch writes its own counts per window, and reading adds them up. So
    no state is held between batches and no row is ever too late to count.
    """
    prepare(spark)
    out = out or run_folder(spark, "play_interval_counts")
    stream = read_log_stream(spark, root, source, files_per_batch)
    plays = (stream.where(F.col("page") == "NextSong")
             .select(from_epoch_ms("ts").alias("start_time")))

    def store_counts(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.window("start_time", width)).agg(F.count(F.lit(1)).alias("plays"))
                  .select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "plays"))
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    query = (plays.writeStream.foreachBatch(store_counts)
             .option("checkpointLocation", f"{out}/_progress/intervals")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    counts = _batches(spark, f"{out}/counts", T.StructType.fromDDL(
        "window_start timestamp, window_end timestamp, plays bigint"))
    return counts.groupBy("window_start", "window_end").agg(F.sum("plays").alias("plays"))
