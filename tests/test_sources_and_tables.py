"""File sources, table maintenance, normal forms, the UDF surface and running sums,
on small files and rows written by the tests themselves."""

from __future__ import annotations

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F

from quarry.functions import udfs
from quarry.operators import normalize, tables
from quarry.operators.running import suffix_sum
from quarry.plans.ingest import ingest_song_json
from quarry.sources import files


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_json_readers(spark, tmp_path):
    # Made-up events for the test: mixed-case keys, an id as text, a bad number, an extra key.
    lines = [
        {"userId": "8", "Level": "free", "ts": 1551399781773, "length": 1.5, "extra": 1},
        {"userid": " 9", "level": "paid", "ts": "1551399781774", "length": "x"},
        {"ts": 1},
    ]
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "b" / "day1.json").write_text("\n".join(json.dumps(x) for x in lines))
    (tmp_path / "a" / "skip.txt").write_text("not json")
    path = str(tmp_path / "a")
    by_name = files.load_json_by_name(spark, path, "userId int, level string, ts bigint, length double",
                                      pattern="*.json")
    assert _rows(by_name) == sorted([(8, "free", 1551399781773, 1.5), (9, "paid", 1551399781774, None),
                                     (None, None, 1, None)], key=_key)
    typed = files.read_tree(spark, path, "*.json", schema="ts bigint, userId string")
    assert typed.count() == 3 and typed.columns == ["ts", "userId"]
    # Declared names and types must match exactly: "userid" and the quoted ts stay null.
    strict = files.read_json_typed(spark, str(tmp_path / "a" / "b"), "userId string, ts bigint")
    assert _rows(strict) == sorted([("8", 1551399781773), (None, None), (None, 1)], key=_key)
    (tmp_path / "plain.json").write_text(json.dumps({"a": 1, "extra": "x"}))
    inferred = files.read_json(spark, str(tmp_path / "plain.json"))
    assert inferred.dtypes == [("a", "bigint"), ("extra", "string")]
    by_path = files.load_json_by_path(spark, str(tmp_path / "a" / "b"),
                                      [("user_id", "$.userId", "string"), ("start_time", "$.ts", "bigint")],
                                      epoch_ms=["start_time"])
    got = {r.user_id: r.start_time for r in by_path.collect()}
    assert got["8"].year == 2019 and got[None] is not None


def test_song_files_one_object_each(spark, tmp_path):
    # Made-up catalogue files for the test, nested like a song-data tree.
    for i, (sid, title) in enumerate([("S1", "Zoë"), ("S2", "A (Live)")]):
        d = tmp_path / "songs" / "A" / chr(ord("A") + i)
        d.mkdir(parents=True)
        (d / f"{sid}.json").write_text(json.dumps({
            "num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
            "artist_location": "", "artist_name": "X", "song_id": sid, "title": title,
            "duration": 1.25, "year": 0}))
    staged = ingest_song_json(spark, str(tmp_path / "songs"), out=str(tmp_path / "out"))
    assert sorted(r.title for r in staged.collect()) == ["A (Live)", "Zoë"]


def test_delimited_loaders(spark, tmp_path):
    # Made-up payments for the test, ';'-separated with a header and doubled quotes.
    p = tmp_path / "pay.csv"
    p.write_text('id;note;amount\n1;"say ""hi""";1.50\n2;plain;2\n')
    typed = files.read_csv_typed(spark, str(p), "id int, note string, amount double", sep=";")
    assert _rows(typed) == [(1, 'say "hi"', 1.5), (2, "plain", 2.0)]
    assert files.read_csv(spark, str(p), sep=";").dtypes == [("id", "string"), ("note", "string"),
                                                             ("amount", "string")]
    bad = tmp_path / "bad.csv"
    bad.write_text("id,amount\n1,2.0\nx,3\n")
    with pytest.raises(Exception):
        files.load_delimited(spark, str(bad), "id int, amount double").collect()
    # Two gzip parts sharing a prefix.
    for i in range(2):
        with gzip.open(tmp_path / f"tickets_{i}.csv.gz", "wt") as fh:
            fh.write(f"{i};10.5\n{i + 10};20.25\n")
    tickets = files.load_compressed(spark, str(tmp_path / "tickets_"), "id int, price double", delimiter=";")
    assert sorted(r.id for r in tickets.collect()) == [0, 1, 10, 11]


def test_array_csv_and_text(spark, tmp_path):
    p = tmp_path / "reviews.csv"
    p.write_text('c1,5,"{a,b}"\nc2,3,{}\nc3,1,\n')
    df = files.load_array_csv(spark, str(p), "customer string, rating int, similar array<string>", ["similar"])
    assert {r.customer: r.similar for r in df.collect()} == {"c1": ["a", "b"], "c2": [], "c3": None}
    with gzip.open(tmp_path / "lines.txt.gz", "wt") as fh:
        fh.write("one\ntwo\n")
    assert [r.value for r in files.read_text(spark, str(tmp_path / "lines.txt.gz")).collect()] == ["one", "two"]


def test_writers_and_manifest(spark, tmp_path):
    df = spark.createDataFrame([(1, 'a "q"'), (2, None)], "id int, t string")
    files.write_csv(df, str(tmp_path / "csv"), quote_all=True)
    text = "".join(p.read_text() for p in (tmp_path / "csv").glob("*.csv"))
    assert '"1","a ""q"""' in text
    files.write_columnar(df, str(tmp_path / "pq"), codec="zstd")
    assert _rows(spark.read.parquet(str(tmp_path / "pq"))) == _rows(df)
    listing = files.file_manifest(spark, str(tmp_path / "pq"), "*.parquet")
    assert listing.columns == ["path", "length", "modificationTime"]
    assert listing.count() >= 1 and all(r.length > 0 for r in listing.collect())


def test_table_maintenance(spark, tmp_path):
    loc = str(tmp_path / "wh")
    tables.reset_tables(spark, "quarry_test_ns", loc, {"users": "user_id bigint, level string"})
    assert spark.table("quarry_test_ns.users").count() == 0
    cols = {r.column_name: r.data_type for r in tables.describe_columns(spark.table("quarry_test_ns.users")).collect()}
    assert cols == {"user_id": "bigint", "level": "string"}
    batch = spark.createDataFrame([(1, "free")], "user_id bigint, level string")
    tables.load_dimension(batch, f"{loc}/users", truncate=False)
    tables.load_dimension(batch, f"{loc}/users", truncate=False)
    assert spark.read.parquet(f"{loc}/users").count() == 2
    tables.load_dimension(batch, f"{loc}/users", truncate=True)
    assert spark.read.parquet(f"{loc}/users").count() == 1
    tables.append_rows(batch, f"{loc}/facts")
    tables.append_rows(batch, f"{loc}/facts")
    assert spark.read.parquet(f"{loc}/facts").count() == 2
    got = tables.sql_view(spark, {"u": batch}, "SELECT count(*) AS n FROM u WHERE level = :lvl", {"lvl": "free"})
    assert got.first().n == 1


def test_defaults_and_key_propagation(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "id int, note string")
    filled = tables.apply_defaults(df, {"note": "dflt", "active": True, "score": 0}, {"score": "int"})
    assert _rows(filled.select("id", "note", "active", "score")) == [(1, None, True, 0), (2, "x", True, 0)]
    child = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "cid int, parent int")
    moved = tables.propagate_keys(child, "parent", spark.createDataFrame([(1, 100)], "old_key int, new_key int"))
    assert _rows(moved) == sorted([(10, 100), (11, 2), (12, None)], key=_key)
    parents = spark.createDataFrame([(1,), (2,), (3,)], "parent int")
    assert sorted(r.parent for r in tables.blocked_deletes(parents, child, "parent", "parent").collect()) == [1, 2]
    nulled = tables.null_deleted_references(child, "parent", spark.createDataFrame([(2,)], "parent int"), "parent")
    assert {r.cid: r.parent for r in nulled.collect()} == {10: 1, 11: None, 12: None}


def test_normal_forms_round_trip(spark):
    # Made-up albums for the test: two albums, five songs, one artist.
    albums = spark.createDataFrame(
        [(1, "Rubber Soul", "The Beatles", 1965, ["Michelle", "Think for Yourself", "In My Life"]),
         (2, "Let It Be", "The Beatles", 1970, ["Let It Be", "Across the Universe"])],
        "album_id int, album_name string, artist_name string, year int, songs array<string>")
    rows = normalize.normalize_1nf(albums, ["album_id", "album_name", "artist_name", "year"], "songs", "song")
    assert rows.count() == 5
    parent, child = normalize.normalize_2nf(rows, ["album_id"], ["album_name", "artist_name", "year"],
                                            ["position", "song"])
    assert parent.count() == 2 and child.count() == 5
    artists, keyed = normalize.normalize_3nf(parent, ["artist_name"], "artist_id")
    assert artists.count() == 1
    back = normalize.denormalize(keyed, [(artists, ["artist_id"], "inner"), (child, ["album_id"], "inner")])
    assert _rows(back.select("album_id", "album_name", "artist_name", "year", "position", "song")) == \
        _rows(rows.select("album_id", "album_name", "artist_name", "year", "position", "song"))


def test_udf_surface_matches_built_ins(spark):
    df = spark.range(0, 200).select((F.col("id") * 1_234_567).alias("ts"))
    built_in = df.select(F.hour(F.timestamp_millis("ts")).alias("h"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    vec = df.select(udfs.pandas_udf(udfs.epoch_ms_hour, "int")("ts").alias("h"))
    row = df.select(udfs.scalar_udf(lambda t: int(t // 3_600_000 % 24), "int")("ts").alias("h"))
    assert _rows(vec) == _rows(built_in) == _rows(row)
    udfs.register_udf(spark, "quarry_hour", lambda t: int(t // 3_600_000 % 24), "int")
    df.createOrReplaceTempView("quarry_ts")
    assert _rows(spark.sql("SELECT quarry_hour(ts) AS h FROM quarry_ts")) == _rows(built_in)
    kv = spark.createDataFrame([("a=1;b=2",), ("bad",)], "line string").select(
        udfs.map_udf(lambda s: dict(p.split("=") for p in s.split(";")) if "=" in s else None)("line").alias("m"))
    assert [r.m for r in kv.collect()] == [{"a": "1", "b": "2"}, None]
    doubled = udfs.map_rows(df, lambda pdf: pdf.assign(ts=pdf.ts * 2), "ts long")
    assert _rows(doubled) == _rows(df.select((F.col("ts") * 2).alias("ts")))
    udfs.sql_function(spark, "quarry_last_day", "d DATE", "DATE", "last_day(d)")
    assert str(spark.sql("SELECT quarry_last_day(DATE'2020-02-10') AS d").first().d) == "2020-02-29"
    udfs.table_function(spark, "quarry_hours_over", "lo INT", "h INT",
                        "SELECT quarry_hour(ts) AS h FROM quarry_ts WHERE quarry_hour(ts) > lo")
    assert spark.sql("SELECT count(*) AS n FROM quarry_hours_over(20)").first().n == \
        built_in.where(F.col("h") > 20).count()


@pytest.mark.parametrize("frame", ["range", "rows"])
def test_running_sums_match_brute_force(spark, frame):
    rnd = random.Random(7)
    rows = [("u1" if rnd.random() < 0.8 else "u2", rnd.randint(0, 20), i, rnd.randint(0, 5)) for i in range(150)]
    df = spark.createDataFrame(rows, "k string, ts bigint, seq int, v int")
    got = {r.seq: r.s for r in suffix_sum(df, ["k"], "ts", F.col("v"), "s", bucket=4, frame=frame,
                                           tie_breaker=["seq"]).collect()}
    for k, ts, seq, _ in rows:
        if frame == "range":
            want = sum(v for k2, t2, _, v in rows if k2 == k and t2 >= ts)
        else:
            want = sum(v for k2, t2, s2, v in rows if k2 == k and (t2 > ts or (t2 == ts and s2 >= seq)))
        assert got[seq] == want


def test_period_loads_replace_only_their_periods(spark, tmp_path):
    from quarry.plans.ingest import load_periods
    # Made-up trips for the test in a dated tree with unpadded months; April is missing.
    def write_month(month, rows):
        d = tmp_path / "src" / "2019" / str(month)
        d.mkdir(parents=True, exist_ok=True)
        (d / "trips.json").write_text("\n".join(json.dumps(r) for r in rows))
    write_month(1, [{"trip_id": 1, "start_time": "2019-01-05 10:00:00"}])
    write_month(2, [{"trip_id": 2, "start_time": "2019-02-05 10:00:00"},
                    {"trip_id": 3, "start_time": "2019-02-28 23:59:59"}])
    write_month(3, [{"trip_id": 4, "start_time": "2019-03-01 00:00:00"}])
    template = str(tmp_path / "src" / "{year}" / "{month}" / "trips.json")
    target = str(tmp_path / "target")
    schema = "trip_id bigint, start_time timestamp"
    first = load_periods(spark, template, "2019-01-01", "2019-04-30", target, schema)
    assert sorted(r.trip_id for r in first.collect()) == [1, 2, 3, 4]
    # February is re-delivered with one trip fewer; a rerun of February replaces only February.
    write_month(2, [{"trip_id": 2, "start_time": "2019-02-05 10:00:00"}])
    again = load_periods(spark, template, "2019-02-01", "2019-02-28", target, schema)
    assert sorted((r.trip_id, r.month) for r in again.collect()) == [(1, 1), (2, 2), (4, 3)]
    twice = load_periods(spark, template, "2019-02-01", "2019-02-28", target, schema)
    assert sorted(r.trip_id for r in twice.collect()) == [1, 2, 4]


def test_delete_restrictions_count_remaining_references(spark):
    requests = spark.createDataFrame([(1,), (2,), (3,), (3,)], "store_id int")
    inventory = spark.createDataFrame([(10, 1), (11, 1), (12, None), (13, 2)], "inventory_id int, store_id int")
    staff = spark.createDataFrame([(5, 2)], "staff_id int, store_id int")
    got = {r.store_id: (r.inventory_refs, r.staff_refs, r.blocked) for r in tables.delete_restrictions(
        requests, "store_id", {"inventory": (inventory, "store_id"), "staff": (staff, "store_id")}).collect()}
    assert got == {1: (2, 0, True), 2: (1, 1, True), 3: (0, 0, False)}


def test_dated_load_keeps_misfiled_rows_and_clears_emptied_slices(spark, out):
    from quarry.plans.ingest import load_periods

    template, target, schema = out + "/in/{year}/{month}", f"{out}/table", "trip_id long, start_time timestamp"
    def deliver(month, rows):
        spark.createDataFrame(rows, "trip_id long, start_time string").write.mode("overwrite").json(f"{out}/in/2019/{month}")
    deliver(1, [(1, "2019-01-05T00:00:00Z"), (2, "2019-01-06T00:00:00Z")])
    deliver(2, [(3, "2019-01-31T00:00:00Z")])
    load_periods(spark, template, "2019-01-01", "2019-01-31", target, schema)
    both = load_periods(spark, template, "2019-02-01", "2019-02-28", target, schema)
    assert sorted((r.trip_id, r.month) for r in both.collect()) == [(1, 1), (2, 1), (3, 2)]
    deliver(1, [])
    rest = load_periods(spark, template, "2019-01-01", "2019-01-31", target, schema)
    assert [(r.trip_id, r.month) for r in rest.collect()] == [(3, 2)]


def test_month_load_clears_a_month_without_trips(spark, out):
    from quarry.plans.bikeshare import load_months

    trips = spark.sql("select 1L trip_id, timestamp'2019-01-05' start_time union all select 2L, timestamp'2019-02-05'")
    load_months(spark, trips, f"{out}/trips", "2019-01", "2019-02")
    load_months(spark, trips.filter("trip_id = 2"), f"{out}/trips", "2019-01", "2019-01")
    assert [r.trip_id for r in spark.read.parquet(f"{out}/trips").collect()] == [2]
