"""Bike-share jobs: monthly loads, station traffic, rider cohorts and summary tables.

Stations and bikes are heavily skewed. Every per-station and per-bike
count here is a hash aggregate with map-side partial aggregation, so a
hot station is reduced to one partial row per task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import enforce, has_rows, union_checks
from quarry.session import prepare, run_folder
from quarry.sources.files import read_exact_csv
from quarry.sources.sinks import read_back, replace_partitions, replace_table, replace_tables
from quarry.sources.tables import SCHEMAS, read_table
from quarry.sources.versions import keeps_one_copy, new_version

log = logging.getLogger(__name__)


def _month_start(month: str) -> _dt.datetime:
    year, mon = (int(x) for x in month.split("-"))
    return _dt.datetime(year, mon, 1)


def _next_month(start: _dt.datetime) -> _dt.datetime:
    return _dt.datetime(start.year + start.month // 12, start.month % 12 + 1, 1)


def load_months(spark: SparkSession, trips: DataFrame, target: str, first: str, last: str) -> None:
    """Load the trips of months ``first``..``last`` (``yyyy-MM``) into ``target``.

    One pruned scan feeds a dynamic partition overwrite: the months loaded
    replace their own year/month folders and no other. A month that has no
    trips any more ends up empty.
    """
    lo, hi = _month_start(first), _next_month(_month_start(last))
    rows = (trips.where((F.col("start_time") >= F.lit(lo)) & (F.col("start_time") < F.lit(hi)))
            .withColumn("year", F.year("start_time").cast("int"))
            .withColumn("month", F.month("start_time").cast("int")))
    months = []
    while lo < hi:
        months.append({"year": lo.year, "month": lo.month})
        lo = _next_month(lo)
    replace_partitions(rows, target, months, spark)


def monthly_trip_load(spark: SparkSession, root: str, out: str | None = None,
                      first: str = "2019-01", last: str = "2019-12",
                      reload: tuple[str, str] = ("2019-06", "2019-07")) -> DataFrame:
    """Backfill ``first``..``last`` into a month-partitioned table, then rerun ``reload``."""
    prepare(spark)
    out = out or run_folder(spark, "monthly_trip_load")
    trips = read_table(spark, root, "trips")
    target = f"{out}/trips"
    load_months(spark, trips, target, first, last)
    if reload:
        load_months(spark, trips, target, *reload)
    like = trips.withColumn("year", F.lit(0)).withColumn("month", F.lit(0))
    return read_back(spark, target, like)


@keeps_one_copy
def station_traffic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Departures and arrivals per station id and name, for ids that have both."""
    prepare(spark)
    trips = read_table(spark, root, "trips")
    departures = (trips.where(F.col("from_station_id").isNotNull())
                  .groupBy(F.col("from_station_id").alias("station_id"))
                  .agg(F.count(F.lit(1)).alias("num_departures")))
    arrivals = (trips.where(F.col("to_station_id").isNotNull())
                .groupBy(F.col("to_station_id").alias("station_id"))
                .agg(F.count(F.lit(1)).alias("num_arrivals")))
    names = (trips.where(F.col("from_station_id").isNotNull())
             .select(F.col("from_station_id").alias("station_id"),
                     F.col("from_station_name").alias("station_name")).distinct())
    table = (names.join(departures, "station_id").join(arrivals, "station_id")
             .select("station_id", "station_name", "num_departures", "num_arrivals"))
    return replace_table(spark, table, f"{out}/station_traffic")


@keeps_one_copy
def rider_cohorts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Older (born 1945 or earlier) and younger (born after 2000) riders, as two tables."""
    prepare(spark)
    trips = read_table(spark, root, "trips")
    cohorts = replace_tables(spark, {
        "older": (trips.where((F.col("birthyear") > 0) & (F.col("birthyear") <= 1945)), f"{out}/older_riders"),
        "younger": (trips.where(F.col("birthyear") > 2000), f"{out}/younger_riders"),
    })
    older, younger = cohorts["older"], cohorts["younger"]
    extremes = (older.select(F.col("birthyear").alias("_old"), F.lit(None).cast("int").alias("_young"))
                .unionByName(younger.select(F.lit(None).cast("int").alias("_old"),
                                            F.col("birthyear").alias("_young")))
                .agg(F.min("_old").alias("oldest"), F.max("_young").alias("youngest"))
                .first())
    if extremes["oldest"] is not None:
        log.info("rider_cohorts: oldest birth year %s", extremes["oldest"])
    if extremes["youngest"] is not None:
        log.info("rider_cohorts: youngest birth year %s", extremes["youngest"])
    return (older.select(F.lit("older").alias("cohort"), *trips.columns)
            .unionByName(younger.select(F.lit("younger").alias("cohort"), *trips.columns)))


@keeps_one_copy
def lifetime_rides(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trips per bike, the null bike id a group of its own with 0 rides, as a replaced table."""
    prepare(spark)
    table = read_table(spark, root, "trips").groupBy("bikeid").agg(F.count("bikeid").alias("rides"))
    return replace_table(spark, table, f"{out}/lifetime_rides")


@keeps_one_copy
def city_station_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stations per city, the null city a group of its own with 0 stations, as a replaced table."""
    prepare(spark)
    table = read_table(spark, root, "stations").groupBy("city").agg(F.count("city").alias("station_count"))
    return replace_table(spark, table, f"{out}/city_station_counts")


@keeps_one_copy
def trip_duration_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Longest, shortest and mean trip duration per bike, as a replaced table."""
    prepare(spark)
    table = read_table(spark, root, "trips").groupBy("bikeid").agg(
        F.max("tripduration").alias("max_tripduration"),
        F.min("tripduration").alias("min_tripduration"),
        # Exact decimal sum, one division in double: avg() on decimals would round to 6 places.
        (F.sum("tripduration").cast("double") / F.count("tripduration")).alias("average_tripduration"))
    return replace_table(spark, table, f"{out}/trip_duration_facts")


# ---------------------------------------------------------------- rebuild from delivered files

def city_traffic(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips and their mean duration for each pair of cities; trips at unknown stations count under a null city.

    Trips are added up by pair of stations first, so that few rows meet the stations.
    """
    routes = trips.groupBy("from_station_id", "to_station_id").agg(
        F.count("*").alias("trips"), F.sum("tripduration").alias("total"), F.count("tripduration").alias("timed"))
    for end in ("from", "to"):
        cities = stations.select(F.col("id").alias(f"{end}_station_id"), F.col("city").alias(f"{end}_city"))
        routes = routes.join(cities, f"{end}_station_id", "left")
    return routes.groupBy("from_city", "to_city").agg(
        F.sum("trips").alias("trips"), (F.sum("total").cast("double") / F.nullif(F.sum("timed"), F.lit(0))).alias("average_tripduration"))


def rebuild_from_csv(spark: SparkSession, trips_csv: str, stations_csv: str, home: str) -> DataFrame:
    """Build the trips and stations tables anew from headed CSV files and return the traffic between cities.

    The new tables are written beside the current ones below ``home`` and take their place only once both have rows
    and the traffic table is written. A failed check raises an error and leaves the old tables in use.
    """
    prepare(spark)
    with new_version(spark, home) as folder:
        loaded = {name: replace_table(spark, read_exact_csv(spark, path, SCHEMAS[name], header=True), f"{folder}/{name}")
                  for name, path in (("trips", trips_csv), ("stations", stations_csv))}
        enforce(union_checks(has_rows(name, table) for name, table in loaded.items()), "loaded table")
        return replace_table(spark, city_traffic(loaded["trips"], loaded["stations"]), f"{folder}/city_traffic")
