"""Jobs that bring stored tables up to date: runs repeated, in any order, or broken off."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

import compare
from quarry.operators.quality import CheckFailed
from quarry.plans import addresses, bikeshare, event_files, ingest, level_history, music_star, reviews, sales_refresh
from quarry.sources import files, versions
from quarry.sources.tables import SCHEMAS, read_table


def _bag(df) -> Counter:
    return Counter(str(r) for r in df.collect())


def _subset(spark, root, tmp_path, name, condition):
    """A data set that holds only the rows of ``name`` that meet ``condition``; other tables are linked."""
    folder = tmp_path / f"data{len(list(tmp_path.iterdir()))}"
    for table in SCHEMAS:
        if table != name:
            folder.mkdir(exist_ok=True)
            (folder / f"{table}.parquet").symlink_to(f"{root}/{table}.parquet")
    read_table(spark, root, name).where(condition).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_level_history_in_any_order(spark, sf0001, tmp_path):
    events = read_table(spark, sf0001, "play_log")
    whole = _bag(level_history.user_level_history(spark, sf0001, out=str(tmp_path / "whole")))
    home, by_file = str(tmp_path / "steps"), F.crc32("file_path") % 3
    for part in (2, 0, 0, 1):  # late files, and one of the parts twice
        found = level_history.update_level_history(spark, events.where(by_file == part), home)
    assert _bag(found) == whole and len(whole) == found.count()


def test_late_play_splits_and_joins_stretches(spark, sf0001, out):
    play = read_table(spark, sf0001, "play_log").where("page = 'NextSong'").limit(1)

    def spans(*plays):
        rows = spark.createDataFrame(plays, "ts long, level string")
        found = level_history.update_level_history(
            spark, play.drop("ts", "level").withColumn("userId", F.lit("7")).crossJoin(rows).select(play.columns), out)
        return [(r.span, r.level, r.start_time.second, r.is_current) for r in found.orderBy("span").collect()]

    assert spans((1000, "free"), (9000, "free")) == [(1, "free", 1, True)]
    assert spans((5000, "paid")) == [(1, "free", 1, False), (2, "paid", 5, False), (3, "free", 9, True)]
    assert spans((7000, None), (9000, "free")) == [(1, "free", 1, False), (2, "paid", 5, False), (3, None, 7, False), (4, "free", 9, True)]


def test_sales_refresh_keeps_loaded_rows(spark, sf0001, tmp_path):
    out, month = str(tmp_path / "star"), 202103
    early = _subset(spark, sf0001, tmp_path, "payment", "payment_id % 2 = 0")
    sales_refresh.refresh_month(spark, early, out, month)
    first = _bag(sales_refresh.stored_sales(spark, out))
    sales_refresh.refresh_month(spark, early, out, month)
    assert _bag(sales_refresh.stored_sales(spark, out)) == first
    sales_refresh.refresh_month(spark, sf0001, out, month)
    sales_refresh.refresh_month(spark, sf0001, out, 202102)
    stored = sales_refresh.stored_sales(spark, out)
    assert first <= _bag(stored) and stored.count() == stored.select("sales_key").distinct().count()
    found = stored.select("date_key", "customer_key", "movie_key", "store_key", "sales_amount")
    want = f"SELECT * FROM ({sales_refresh.SALES_FACT_SQL}) WHERE date_key // 100 IN (202102, 202103)"
    assert compare.diff(compare.rows_of_spark(found), compare.rows_of_duckdb(compare.duckdb_for(sf0001), want)) == []
    dates = spark.read.parquet(f"{out}/dim_date")
    assert dates.count() == dates.select("date_key").distinct().count() > 0
    assert spark.read.parquet(f"{out}/dim_customer").count() == read_table(spark, sf0001, "renter").count()


def test_event_days_replace_only_themselves(spark, tmp_path):
    # Made-up events; a nested object shows that columns are bound through paths.
    def deliver(day, *events):
        folder = tmp_path / "in" / "2019" / "3"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"2019-03-{day:02d}-events.json").write_text("".join(json.dumps(e) + "\n" for e in events))

    template = str(tmp_path / "in" / "{year}" / "{month}" / "{year}-{month:02d}-{day:02d}-events.json")
    paths = [(c, "$.who.id" if c == "userId" else p, t) for c, p, t in ingest.EVENT_PATHS]

    def load(first, last):
        table = ingest.load_event_days(spark, template, f"2019-03-{first:02d}", f"2019-03-{last:02d}", str(tmp_path / "table"), paths)
        return sorted(((r.load_date.day, r.userId, r.song, r.ts.microsecond) for r in table.collect()), key=str)

    deliver(1, {"ts": 1551399781773, "who": {"id": " 8 "}, "song": ""}, {"ts": 1, "who": {"id": "x"}, "song": "a"})
    deliver(3, {"ts": 5, "who": {"id": 9}, "song": "b"})
    assert load(3, 3) == [(3, 9, "b", 5000)]
    assert load(1, 2) == sorted([(1, 8, "", 773000), (1, None, "a", 1000), (3, 9, "b", 5000)], key=str)
    deliver(1)
    deliver(3, {"ts": 6, "who": {"id": 9}, "song": None})
    assert load(1, 2) == [(3, 9, "b", 5000)]
    assert load(3, 3) == [(3, 9, None, 6000)]
    (tmp_path / "in" / "2019" / "3" / "2019-03-03-events.json").unlink()
    assert load(3, 3) == []


def test_only_new_periods_are_merged(spark, sf0001, tmp_path):
    out = str(tmp_path / "totals")
    whole = read_table(spark, sf0001, "play_log")
    early = _subset(spark, sf0001, tmp_path, "play_log", "file_path < 'log_data/2019/4'")
    event_files.merge_period_totals(spark, early, out=out)
    # Periods merged before are not read again: their plays are gone from this input.
    late = _subset(spark, sf0001, tmp_path, "play_log", "file_path >= 'log_data/2019/4' or page <> 'NextSong'")
    found = event_files.merge_period_totals(spark, late, out=out)
    want = event_files.totals_view(event_files.merge_totals(None, event_files.period_partials(whole)))

    def view(df):
        return {r.user_id: (r.plays, round(r.total_length or 0, 6)) for r in df.collect()}
    assert view(found) == view(want) == view(event_files.merge_period_totals(spark, sf0001, out=out))
    last = spark.read.parquet(f"{out}/totals_by_period").groupBy("user_id").agg(F.max("plays").alias("plays"))
    assert {r.user_id: r.plays for r in last.collect()} == {u: n for u, (n, _) in view(want).items()}


def test_missing_fields_take_defaults(spark, tmp_path):
    # Made-up films.
    (tmp_path / "films.json").write_text("\n".join(json.dumps(f) for f in [
        {"film_id": 1, "title": "", "cast": []}, {"film_id": 2, "rating": None, "rental_rate": 1.5, "cast": ["A, B", ""]}]))
    rows = {r.film_id: r for r in ingest.load_new_films(spark, str(tmp_path / "films.json"), str(tmp_path / "out")).collect()}
    assert (rows[1].rating, rows[1].rental_duration, str(rows[1].rental_rate), rows[1].title, rows[1].cast) == ("G", 3, "4.99", "", [])
    assert (rows[2].rating, str(rows[2].rental_rate), str(rows[2].replacement_cost), rows[2].title, rows[2].cast) == (None, "1.50", "19.99", None, ["A, B", ""])


def test_failed_rebuild_leaves_old_tables(spark, sf0001, tmp_path):
    home = str(tmp_path / "tables")
    for name in ("trips", "stations"):
        files.write_exact_csv(read_table(spark, sf0001, name), f"{tmp_path}/{name}", header=True)
    first = _bag(bikeshare.rebuild_from_csv(spark, f"{tmp_path}/trips", f"{tmp_path}/stations", home))
    files.write_exact_csv(read_table(spark, sf0001, "stations").limit(0), f"{tmp_path}/none", header=True)
    with pytest.raises(CheckFailed):
        bikeshare.rebuild_from_csv(spark, f"{tmp_path}/trips", f"{tmp_path}/none", home)
    now = versions.current_folder(spark, home)
    assert _bag(spark.read.parquet(f"{now}/city_traffic")) == first
    assert _bag(spark.read.schema(SCHEMAS["trips"]).parquet(f"{now}/trips")) == _bag(read_table(spark, sf0001, "trips"))


def test_addresses_come_back_from_their_tables(spark, sf0001, out):
    ids = addresses.address_3nf(spark, sf0001, out=out)
    address, city, country = (spark.read.parquet(f"{out}/{t}") for t in ("address", "city", "country"))
    back = ids.join(address.drop("city_id"), "address_id").join(city.drop("country_id"), "city_id").join(country, "country_id", "left")
    want = read_table(spark, sf0001, "renter").select(F.col("customer_id"), *[f"address.{c}" for c in addresses.ADDRESS])
    assert _bag(back.where("owner = 'renter'").select(F.col("owner_id").alias("customer_id"), *addresses.ADDRESS)) == _bag(want)


def test_odd_text_and_lists_survive_csv(spark, tmp_path):
    odd = ["", " ", "a,b", '"', '\\"', "\\", "{x}", "NULL", "null", "line\nbreak", "cr\r\nlf", "\r", "ü", "'", " pad ", "\\N", None]
    lists = [None, [], [None], [""], odd, ["x", "x"], ["é{}", "tail\\"], ["long" * 20_000]]
    rows = [(i, t, lists[i % len(lists)]) for i, t in enumerate(odd * 2)]
    table = spark.createDataFrame(rows, "review_id bigint, product_title string, similar_product_ids array<string>")
    table = table.select(*[F.col(f) if f in table.columns else F.lit(None).cast(t).alias(f) for f, t in (c.split(" ") for c in SCHEMAS["product_review"].split(", "))])
    files.write_exact_csv(table, str(tmp_path / "csv"))
    assert _bag(reviews.load_review_csv(spark, str(tmp_path / "csv"), str(tmp_path / "out"))) == _bag(table)


def test_default_runs_take_turns(spark, sf0001, tmp_path):
    @versions.keeps_one_copy
    def job(spark, root, out=None, fail=False):
        spark.range(3).write.mode("overwrite").parquet(f"{out}/numbers")
        if fail:
            raise ValueError("broken off")
        return spark.read.parquet(f"{out}/numbers")

    root = str(tmp_path)
    home = versions.standing_folder(spark, "job", root)
    assert versions.current_folder(spark, home) is None
    first = job(spark, root)
    used = versions.current_folder(spark, home)
    with pytest.raises(ValueError):
        job(spark, root, fail=True)
    assert versions.current_folder(spark, home) == used and first.count() == 3
    assert job(spark, root).count() == 3 and versions.current_folder(spark, home) != used
    job(spark, root)
    assert versions.current_folder(spark, home) == used


def test_play_ids_go_on_between_default_runs(spark, sf0001, tmp_path):
    root = _subset(spark, sf0001, tmp_path, "play_log", "page = 'NextSong'")
    ids = [{r.songplay_id for r in music_star.row_play_star(spark, root).collect()} for _ in range(3)]
    assert len(set.union(*ids)) == sum(map(len, ids))
