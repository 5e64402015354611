"""Job-level properties: round trips, reruns, streaming restarts, invariants and plan shape."""

from __future__ import annotations

import contextlib
import glob
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import (bikeshare, clickstream, event_files, films, music_star, music_tables, rental,
                          ssb, text)
from quarry.plans import checks as check_jobs
from quarry.operators.quality import CheckFailed
from quarry.sources.sinks import cluster_for_write
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import plays as streaming


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cube_equals_union_of_group_bys(spark, sf001):
    cube = rental.revenue_cube_month_country(spark, sf001)
    sales = rental.sales(spark, sf001, film=True, store=True, renter=True).select(
        F.month("payment_date").cast("int").alias("month"), F.col("store_country").alias("country"),
        "amount")
    parts = []
    for gid, keys in [(0, ["month", "country"]), (1, ["month"]), (2, ["country"]), (3, [])]:
        g = sales.groupBy(*keys).agg(F.sum("amount").cast("decimal(28,2)").alias("revenue"))
        for k in ["month", "country"]:
            if k not in keys:
                g = g.withColumn(k, F.lit(None).cast("int" if k == "month" else "string"))
        parts.append(g.select("month", "country", F.lit(gid).alias("grouping_id"), "revenue"))
    union = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    def key(r):
        return tuple((v is None, str(v)) for v in r)
    assert sorted(map(tuple, cube.collect()), key=key) == sorted(map(tuple, union.collect()), key=key)


def test_fact_total_equals_payment_total_for_matched_payments(spark, sf001):
    row = rental.fact_total_tolerance(spark, sf001).first()
    assert row.passed and row.observed <= row.expected


def test_language_3nf_is_lossless(spark, sf001, out):
    ids = films.film_language_3nf(spark, sf001, out=out)
    language = spark.read.parquet(f"{out}/language")
    back = (ids.join(language.withColumnsRenamed({"language_id": "language_id", "name": "language"}),
                     "language_id", "left")
            .join(language.withColumnsRenamed({"language_id": "original_language_id",
                                               "name": "original_language"}),
                  "original_language_id", "left")
            .select("film_id", "language", "original_language"))
    film = read_table(spark, sf001, "film").select("film_id", "language", "original_language")
    assert _rows(back) == _rows(film)
    assert [r.language_id for r in language.orderBy("name").collect()] == list(range(1, language.count() + 1))


def test_monthly_loads_replace_only_their_months(spark, sf001, out):
    trips = read_table(spark, sf001, "trips")
    target = f"{out}/trips"
    bikeshare.load_months(spark, trips, target, "2019-01", "2019-12")
    first = _rows(spark.read.parquet(target))
    bikeshare.load_months(spark, trips, target, "2019-03", "2019-03")
    bikeshare.load_months(spark, trips, target, "2019-11", "2019-12")
    assert _rows(spark.read.parquet(target)) == first
    assert len(first) == trips.where(F.year("start_time") == 2019).count()


def _play_log_rows(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "play_log")


def test_streaming_restart_neither_loses_nor_repeats(spark, data_root, tmp_path):
    events = _play_log_rows(spark, data_root)
    files = sorted(r.file_path for r in events.select("file_path").distinct().collect())
    source = tmp_path / "arrivals"
    out = str(tmp_path / "load")
    half = len(files) // 2
    # Files arrive in two waves; the job runs after each and must resume where it stopped.
    for i, f in enumerate(files[:half]):
        events.where(F.col("file_path") == f).coalesce(1).write.parquet(str(source / f"part{i:03d}"))
    first = streaming.hourly_play_load(spark, f"{data_root}/sf0.001", out=out,
                                       source=str(source / "*"), files_per_batch=3).count()
    for i, f in enumerate(files[half:], start=half):
        events.where(F.col("file_path") == f).coalesce(1).write.parquet(str(source / f"part{i:03d}"))
    second = streaming.hourly_play_load(spark, f"{data_root}/sf0.001", out=out,
                                        source=str(source / "*"), files_per_batch=3)
    whole = streaming.hourly_fact(events, read_table(spark, f"{data_root}/sf0.001", "song_meta"))
    assert 0 < first < second.count()
    assert _rows(second) == _rows(whole)


def test_hourly_load_shares_a_batch_only_once_it_is_cached(spark, sf0001, tmp_path, monkeypatch):
    held, write_all = [], streaming.write_all

    def watched(writes):
        if len(writes) > 1:
            held.append([(i.numCachedPartitions(), i.numPartitions()) for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()])
        write_all(writes)

    spark.catalog.clearCache()
    monkeypatch.setattr(streaming, "write_all", watched)
    streaming.hourly_play_load(spark, sf0001, out=str(tmp_path / "o"))
    assert held and all(len(batch) == 1 and batch[0][0] == batch[0][1] > 0 for batch in held)


def test_hourly_load_gates_look_at_one_row_of_each_table(spark, sf0001, tmp_path, monkeypatch):
    seen = {}
    monkeypatch.setattr(streaming.q, "enforce", lambda checks, label: seen.update({r.table_name: (r.observed, r.passed) for r in checks.collect()}))
    streaming.hourly_play_load(spark, sf0001, out=str(tmp_path / "o"))
    assert seen == {name: (1, True) for name in ["songplays", "users", "songs", "artists", "time"]}


def test_interval_counts_stream_equals_batch(spark, data_root, tmp_path):
    events = _play_log_rows(spark, data_root)
    source = tmp_path / "arrivals"
    for i, f in enumerate(sorted(r.file_path for r in events.select("file_path").distinct().collect())):
        events.where(F.col("file_path") == f).coalesce(1).write.parquet(str(source / f"part{i:03d}"))
    got = streaming.play_interval_counts(spark, f"{data_root}/sf0.001", out=str(tmp_path / "o"),
                                         source=str(source / "*"), files_per_batch=2)
    plays = events.where(F.col("page") == "NextSong")
    want = (plays.groupBy(F.window(F.timestamp_millis("ts"), "1 hour"))
            .agg(F.count(F.lit(1)).alias("plays"))
            .select(F.col("window.start"), F.col("window.end"), "plays"))
    assert _rows(got) == _rows(want)


def test_period_merges_equal_whole_totals(spark, sf0001):
    got = event_files.merge_period_totals(spark, sf0001)
    partials = event_files.period_partials(read_table(spark, sf0001, "play_log"))
    whole = event_files.totals_view(event_files.merge_totals(None, partials))
    # The same totals merged one period at a time with the incremental step.
    totals = None
    for period in sorted(r.period for r in partials.select("period").distinct().collect()):
        totals = event_files.merge_totals(totals, partials.where(F.col("period") == period)).checkpoint()
    stepwise = event_files.totals_view(totals)

    def view(df):
        return {r.user_id: (r.plays, round(r.total_length or 0, 6)) for r in df.collect()}
    assert view(got) == view(whole) == view(stepwise)


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up events for the test: commas, quotes, line breaks, Unicode, empty text and nulls.
    rows = [
        ("Art, \"The\" Band", "Zoë", "F", 0, "O'Neil", 1.5, "free", "Town-Town, ST-ST", 7, "Line\nbreak", " 8"),
        ("Plain", "", None, 1, None, None, "paid", None, 7, "", ""),
        ("Ünïcode ✓", "名前", "M", 2, "Ñ", 2.25, "free", "\"quoted\"", 8, "tab\there", "9"),
    ]
    cols = event_files.CSV_COLUMNS
    schema = ", ".join(f"{c} {t}" for c, t in zip(cols, [
        "string", "string", "string", "int", "string", "double", "string", "string", "bigint",
        "string", "string"]))
    df = spark.createDataFrame(rows, schema)
    full = df
    for name in SCHEMAS["play_log"].split(", "):
        col, kind = name.split(" ", 1)
        if col not in cols:
            full = full.withColumn(col, F.lit(None).cast(kind))
    root = tmp_path / "data"
    full.write.parquet(str(root / "play_log.parquet"))
    back = event_files.event_csv_consolidate(spark, str(root), out=str(tmp_path / "csv"))
    assert _rows(back) == _rows(df)


def test_capped_export_respects_the_cap(spark, sf0001, tmp_path):
    out = str(tmp_path / "export")
    back = event_files.capped_partition_export(spark, sf0001, out=out, max_rows=100)
    assert back.count() == read_table(spark, sf0001, "play_log").count()
    files = glob.glob(f"{out}/events_by_day/day=*/*.parquet")
    assert files and max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 100


@pytest.mark.parametrize("order, shuffled", [("ts", False), ("hash(ts)", True)])
def test_export_shuffles_only_scattered_days(spark, sf0001, tmp_path, order, shuffled):
    # Made-up extra events for the test: one comes three times, one has no time.
    log = read_table(spark, sf0001, "play_log")
    one = log.limit(1)
    events = log.union(one).union(one).union(one.withColumn("ts", F.lit(None).cast("long")))
    root = str(tmp_path / "data")
    events.repartitionByRange(6, F.expr(order)).write.parquet(f"{root}/play_log.parquet")
    with_day = read_table(spark, root, "play_log").withColumn("day", F.to_date(F.timestamp_millis("ts")))
    plan = cluster_for_write(with_day, ["day"], max_rows=100)._jdf.queryExecution().optimizedPlan().toString()
    assert ("Rebalance" in plan) == shuffled
    back = event_files.capped_partition_export(spark, root, out=str(tmp_path / "out"), max_rows=100)
    assert sorted(map(str, back.collect())) == sorted(map(str, with_day.collect()))
    files = glob.glob(f"{tmp_path}/out/events_by_day/day=*/*.parquet")
    assert max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 100


def test_export_of_an_empty_log(spark, sf0001, tmp_path):
    root = str(tmp_path / "data")
    read_table(spark, sf0001, "play_log").limit(0).write.parquet(f"{root}/play_log.parquet")
    assert event_files.capped_partition_export(spark, root, out=str(tmp_path / "out")).count() == 0


def test_query_table_reload_is_idempotent(spark, sf0001):
    from quarry.plans.music_tables import load_query_table
    events = read_table(spark, sf0001, "play_log").where(F.col("artist").isNotNull() & (F.col("artist") != ""))
    batch = events.withColumnsRenamed({"sessionId": "session_id", "itemInSession": "item_in_session"})
    values = [F.col("artist"), F.col("song").alias("song_title"), F.col("length").alias("song_length")]
    once = load_query_table(None, batch, ["session_id", "item_in_session"], values)
    halves = load_query_table(
        load_query_table(None, batch.where(F.col("ts") % 2 == 0), ["session_id", "item_in_session"], values),
        batch.where(F.col("ts") % 2 == 1), ["session_id", "item_in_session"], values)
    twice = load_query_table(once, batch, ["session_id", "item_in_session"], values)
    assert _rows(once) == _rows(halves) == _rows(twice)


def test_playlist_keeps_the_last_write_of_each_position(spark, tmp_path):
    # Made-up plays for the test: user, session, position, time, song, artist, first name.
    plays = [(" 7", 1, 0, 10, "Old", "Artist", "Ann"), ("7", 1, 0, 20, None, "Artist", "Ann"), ("7", 1, 0, 20, "New", "Artist", None),
             ("7", 1, 0, 20, "New", "Artist", "Bea"), ("7", 1, 0, 20, "New", "Artist", "Bea"), ("7", 1, 1, 5, None, "Other", None),
             ("x", 1, 0, 30, "No user", "Artist", "Cem"), ("7", 1, 0, 40, "No artist", "", "Ann"), (None, 1, 2, 1, "No user", "Artist", "Dee")]
    df = spark.createDataFrame(plays, "userId string, sessionId long, itemInSession int, ts long, song string, artist string, firstName string")
    missing = [c.split(" ") for c in SCHEMAS["play_log"].split(", ") if c.split(" ")[0] not in df.columns]
    df.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in missing]).write.parquet(str(tmp_path / "data/play_log.parquet"))
    table = music_tables.user_session_playlist(spark, str(tmp_path / "data"), out=str(tmp_path / "out"))
    assert table.columns == ["user_id", "session_id", "item_in_session", "artist", "song", "first_name", "last_name"]
    assert _rows(table) == [(7, 1, 0, "Artist", "New", "Bea", None), (7, 1, 1, "Other", None, None, None)]


def test_rewards_thresholds_must_be_positive(spark, sf0001):
    with pytest.raises(ValueError):
        rental.rewards_report(spark, sf0001, min_count=0)
    with pytest.raises(ValueError):
        rental.rewards_report(spark, sf0001, min_amount="0")


def test_checks_fail_the_run_on_request(spark, sf0001):
    with pytest.raises(CheckFailed):
        check_jobs.key_uniqueness_check(spark, sf0001, raise_on_failure=True)
    check_jobs.table_row_counts(spark, sf0001, raise_on_failure=True)


def test_approx_listeners_within_tolerance(spark, data_root):
    root = f"{data_root}/sf0.1"
    got = {r.day: r.approx_listeners for r in clickstream.approx_daily_listeners(spark, root).collect()}
    plays = read_table(spark, root, "play_log").where(F.col("page") == "NextSong")
    exact = {r.day: r.n for r in plays.select(
        F.to_date(F.timestamp_millis("ts")).alias("day"),
        F.expr("try_cast(trim(userId) AS BIGINT)").alias("u")).where(F.col("u").isNotNull())
        .groupBy("day").agg(F.count_distinct("u").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_dense_song_keys_repeat(spark, sf001):
    from quarry.plans.catalogue import dense_surrogate_keys
    assert _rows(dense_surrogate_keys(spark, sf001)) == _rows(dense_surrogate_keys(spark, sf001))


def test_row_star_ids_unique_and_dimensions_first_rows(spark, sf001, out):
    fact = music_star.row_play_star(spark, sf001, out=out)
    n = fact.count()
    assert fact.select("songplay_id").distinct().count() == n
    assert n == read_table(spark, sf001, "play_log").where(F.col("page") == "NextSong").count()
    users = spark.read.parquet(f"{out}/users")
    assert users.count() == users.select("user_id").distinct().count()


def test_lake_star_folders(spark, sf0001, out):
    plays = music_star.lake_play_star(spark, sf0001, out=out)
    assert plays.select("songplay_id").distinct().count() == plays.count()
    assert glob.glob(f"{out}/songs/year=*/artist_id=*")
    assert glob.glob(f"{out}/time/year=*/month=*")
    assert glob.glob(f"{out}/songplays/year=*/month=*")
    assert os.path.isdir(f"{out}/artists") and os.path.isdir(f"{out}/users")


# ---------------------------------------------------------------- plan shape

def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    trips = read_table(spark, sf001, "trips").where(F.col("start_time") >= F.lit("2019-06-01").cast("timestamp"))
    plan = _plan(trips.select("bikeid"))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in plan
    districts = rental.top_districts(spark, sf001)
    assert "ReadSchema: struct<address:struct<district:string>>" in _plan(districts)


def test_bucketed_join_moves_no_data(spark, sf001, out):
    result = ssb.ssb_daily_revenue(spark, sf001, out=out)
    plan = _plan(result)
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning(l_orderkey" not in plan
    assert "Exchange hashpartitioning(o_orderkey" not in plan


def test_month_folders_are_pruned(spark, sf001, out):
    loaded = bikeshare.monthly_trip_load(spark, sf001, out=out)
    march = loaded.where((F.col("year") == 2019) & (F.col("month") == 3))
    plan = _plan(march)
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan
    assert march.count() == read_table(spark, sf001, "trips").where(
        F.date_format("start_time", "yyyy-MM") == "2019-03").count()


def test_key_lookup_reaches_the_scan(spark, sf001, out):
    from quarry.plans.music_tables import lookup, session_item_table
    table = session_item_table(spark, sf001, out=out)
    some = table.select("session_id").first().session_id
    found = lookup(table, ["item_in_session"], session_id=some)
    assert "PushedFilters: [IsNotNull(session_id), EqualTo(session_id," in _plan(found)
    items = [r.item_in_session for r in found.collect()]
    assert items == sorted(items) and len(items) == len(set(items))


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    root = tmp_path / "data"
    events = read_table(spark, sf0001, "play_log")
    events.repartition(3).write.parquet(str(root / "play_log.parquet"))
    read_table(spark, sf0001, "song_meta").write.parquet(str(root / "song_meta.parquet"))
    got = streaming.play_interval_counts(spark, str(root), out=str(tmp_path / "o"))
    assert got.agg(F.sum("plays")).first()[0] == events.where(F.col("page") == "NextSong").count()


def test_streams_over_an_empty_arrival_folder(spark, sf0001, tmp_path):
    source = tmp_path / "arrivals"
    read_table(spark, sf0001, "play_log").limit(0).write.parquet(str(source / "empty"))
    counts = streaming.play_interval_counts(spark, sf0001, out=str(tmp_path / "o1"), source=str(source / "*"))
    assert counts.count() == 0
    with pytest.raises(CheckFailed):
        streaming.hourly_play_load(spark, sf0001, out=str(tmp_path / "o2"), source=str(source / "*"))


def test_cube_is_one_pass(spark, sf001):
    # All groupings come from one expansion of the joined sales, not four joins.
    plan = _plan(rental.revenue_cube_month_country(spark, sf001))
    assert plan.count("Expand") >= 1 and "Union" not in plan


def test_running_counts_never_window_over_a_user_alone(spark, sf001):
    plan = _plan(clickstream.downgrade_phases(spark, sf001))
    # The row-level window is keyed by user and time slice; only the small per-slice
    # carry table is windowed by user.
    row_level = [line for line in plan.splitlines()
                 if "windowspecdefinition(" in line and "ts#" in line]
    assert row_level and all("_kv1" in line for line in row_level)


def test_plays_count_however_late_they_arrive(spark, sf0001, tmp_path):
    # Made-up plays of one hour; one arrives three weeks of log time after the others.
    source, day = tmp_path / "arrivals", 86_400_000
    log = read_table(spark, sf0001, "play_log").where(F.col("page") == "NextSong").limit(1)
    for n, ts in enumerate([0, 20 * day, 21 * day, 1000]):
        log.withColumn("ts", F.lit(ts).cast("long")).write.parquet(str(source / f"part{n}"))
        counts = streaming.play_interval_counts(spark, sf0001, out=str(tmp_path / "o"), source=str(source / "*"))
    assert sorted(r.plays for r in counts.collect()) == [1, 1, 2]


def test_users_are_stored_once_over_two_runs(spark, sf0001, out):
    first = _rows(music_tables.user_first_seen(spark, sf0001, out=out))
    assert _rows(music_tables.user_first_seen(spark, sf0001, out=out)) == first


def test_play_ids_are_never_used_twice(spark, sf0001, out):
    ids = [{r.songplay_id for r in music_star.row_play_star(spark, sf0001, out=out).collect()} for _ in range(2)]
    assert len(ids[0]) == len(ids[1]) and not ids[0] & ids[1]


def test_tolerance_check_is_stored(spark, sf0001, out):
    checks = rental.fact_total_tolerance(spark, sf0001, out=out)
    assert _rows(spark.read.parquet(f"{out}/checks")) == _rows(checks)
