"""Song-catalogue modelling: dense surrogate keys and a read-optimised artist table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keys import dense_ids
from quarry.session import prepare
from quarry.sources.sinks import replace_table
from quarry.sources.tables import read_table
from quarry.sources.versions import keeps_one_copy


def dense_surrogate_keys(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Every distinct song id with a gap-free key in code-point order of the id.

    The numbering is range-partitioned (see :mod:`quarry.operators.keys`), so
    it never runs in a single task, and it repeats exactly over the same input.
    """
    prepare(spark)
    ids = (read_table(spark, root, "song_meta").where(F.col("song_id").isNotNull())
           .select("song_id").distinct())
    return dense_ids(ids, "song_key", order=["song_id"], start=start).select("song_id", "song_key")


@keeps_one_copy
def artist_catalog_length(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per artist: distinct songs and total running time, written as a pre-joined table."""
    prepare(spark)
    songs = read_table(spark, root, "song_meta").where(F.col("artist_id").isNotNull()).distinct()
    table = songs.groupBy("artist_id").agg(F.count_distinct("song_id").alias("songs"),
                                           F.sum("duration").alias("total_duration"))
    return replace_table(spark, table, f"{out}/artist_catalog_length")
