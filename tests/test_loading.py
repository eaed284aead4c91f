"""Ratings backfill, report-table loads, catalog tables, CSV and JDBC sources."""

from __future__ import annotations

import datetime
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwise.functions.ids import canonical_id
from reelwise.operators import backfill
from reelwise.plans import loading, watching
from reelwise.plans.stages import StagePaths, run_metadata_stage
from reelwise.sources import csv as csv_io
from reelwise.sources.tables import VIEWS_PROGRESS, read_table
from tests.oracle import assert_same_rows, duckdb_over

LOAD_TIME = datetime.datetime(2024, 4, 5, 6, 7, 8, tzinfo=datetime.timezone.utc)


def test_rating_normalize_matches_sql(spark, sf001):
    assert_same_rows(loading.rating_normalize(spark, sf001), duckdb_over(sf001), loading.RATING_NORMALIZE_SQL)


def test_backfill_laws(spark, sf001, tmp_path):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    out = loading.backfill_events(spark, ratings, str(tmp_path / "b"), str(tmp_path / "q"),
                                  F.lit(LOAD_TIME).cast("timestamp"))
    rows = out.collect()
    rated = ratings.where("rating IS NOT NULL")
    assert len(rows) == 2 * rated.count()
    assert len({r.id for r in rows}) == len(rows)
    assert spark.read.parquet(str(tmp_path / "q")).count() == ratings.count() - rated.count()
    epoch = int(LOAD_TIME.timestamp())
    assert all(r.event_timestamp == epoch for r in rows)
    starts = [r.frame_time for r in rows if r.event_type == "starting"]
    assert all(s % 60 == 0 and 0 <= s <= 600 for s in starts)
    # pair each starting event with its stopped partner through the id scheme
    pairs = (out.groupBy("user_id", "movie_id", "created_at")
             .agg(F.min(F.when(F.col("event_type") == "starting", F.col("frame_time"))).alias("s"),
                  F.min(F.when(F.col("event_type") == "stopped", F.col("frame_time"))).alias("e")))
    assert pairs.where("e < s").count() == 0
    expected_users = rated.select(canonical_id(F.col("user_id").cast("string")).alias("u")).distinct()
    assert expected_users.exceptAll(out.select(F.col("user_id").alias("u")).distinct()).count() == 0


def test_backfill_zero_rating_stops_at_start(spark):
    ratings = spark.createDataFrame([(1, 2, 0.0, 10), (1, 2, 0.0, 10), (3, 4, 5.0, 11)],
                                    "user_id long, movie_id long, rating double, rated_at long")
    ev = backfill.ratings_to_events(ratings, F.lit(LOAD_TIME).cast("timestamp")).collect()
    assert len(ev) == 6 and len({e.id for e in ev}) == 6
    zero = [e for e in ev if e.movie_id == canonical_id_text("2")]
    assert len({e.frame_time for e in zero}) == 1  # stopped equals start, same draw for repeats
    five = {e.event_type: e.frame_time for e in ev if e.movie_id == canonical_id_text("4")}
    assert five["stopped"] - five["starting"] in (108000, 216000, 324000)


def canonical_id_text(raw: str) -> str:
    return str(uuid.uuid5(uuid.UUID("6ba7b816-9dad-11d1-80b4-00c04fd430c8"), raw))


def test_views_load_truncating_reload_keeps_one_copy(spark, sf001, tmp_path):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    db = f"t_{uuid.uuid4().hex[:8]}"
    first = loading.load_views_progress(spark, ratings, db, str(tmp_path / "wh"))
    n = ratings.where("rating IS NOT NULL").count()
    assert first.count() == n
    assert loading.load_views_progress(spark, ratings, db, str(tmp_path / "wh")).count() == 2 * n
    again = loading.load_views_progress(spark, ratings, db, str(tmp_path / "wh"), truncate_first=True)
    rows = again.collect()
    assert len(rows) == n and len({r.id for r in rows}) == n
    assert all(1 <= r.movie_frame <= 7200 for r in rows)


def test_positional_load(spark, sf001, tmp_path):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    db = f"p_{uuid.uuid4().hex[:8]}"
    out = loading.load_views_by_position(spark, ratings, db, str(tmp_path / "wh"))
    out = loading.load_views_by_position(spark, ratings, db, str(tmp_path / "wh"))
    assert out.count() == ratings.count()
    want = ratings.select(F.col("user_id").cast("string"), F.col("movie_id").cast("string"),
                          F.col("rated_at").alias("movie_frame"))
    assert out.select("user_id", "movie_id", "movie_frame").exceptAll(want).count() == 0


def test_table_reload_and_drop(spark, sf001, tmp_path):
    views = spark.read.parquet(f"{sf001}/views_progress.parquet")
    db = f"r_{uuid.uuid4().hex[:8]}"
    loading.reload_table(spark, views, db, "vp", str(tmp_path / "wh"))
    loading.reload_table(spark, views, db, "vp", str(tmp_path / "wh"))
    back = loading.reload_table(spark, views, db, "vp", str(tmp_path / "wh"), truncate_first=True)
    assert back.exceptAll(views).count() == 0 and views.exceptAll(back).count() == 0
    loading.reload_table(spark, views, db, "vp", str(tmp_path / "wh"), drop_table=True)
    assert not spark.catalog.tableExists(f"{db}.vp")


def test_catalog_csv_by_header(spark, tmp_path):
    # made-up catalog export: columns out of order, quotes doubled, commas and Unicode in titles
    text = ('duration,title,id\n'
            '" 5400 ","Say ""hi"", fine",m1\n'
            '5400.0,Фильм,m2\n'
            ',empty duration,m3\n'
            '-5,"a, b",\n')
    path = tmp_path / "catalog.csv"
    path.write_text(text, encoding="utf-8")
    got = [tuple(r) for r in csv_io.read_catalog_csv(spark, str(path)).collect()]
    assert got == [("m1", 5400), ("m2", None), ("m3", None), (None, -5)]
    with pytest.raises(Exception):
        csv_io.read_catalog_csv(spark, str(tmp_path / "missing.csv")).collect()


def test_positional_csv_drops_extra_columns(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text("userId,movieId,rating,timestamp\n1,2,3.5,100,x\n4,5,,200,y\n", encoding="utf-8")
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
                           T.StructField("rating", T.DoubleType())])
    got = [tuple(r) for r in csv_io.read_positional_csv(spark, str(path), schema).collect()]
    assert got == [(1, 2, 3.5), (4, 5, None)]


def test_typed_text_skips_leading_lines_per_file(spark, tmp_path):
    folder = tmp_path / "dump"
    folder.mkdir()
    for f in range(3):
        lines = ["id,user_id,movie_id,rating,movie_frame,created", "# exported", "# by hand"]
        lines += [f"|{f * 100 + i}|,|7|,|8|,|4.5|,|{i + 1}|,|2024-02-01 10:00:0{i}|" for i in range(5)]
        (folder / f"part-{f}.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    out = csv_io.read_typed_text(spark, str(folder), VIEWS_PROGRESS, sep=",", quote="|", skip_lines=3)
    rows = sorted(out.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == sorted(f * 100 + i for f in range(3) for i in range(5))
    assert rows[0].created == datetime.datetime(2024, 2, 1, 10, 0, 0)


def test_metadata_defaults_fill_and_agree(spark, sf001, tmp_path):
    meta = spark.read.parquet(f"{sf001}/movie_metadata.parquet")
    filled = run_metadata_stage(spark, meta, StagePaths(str(tmp_path / "a")), fill_defaults=True)
    plain = run_metadata_stage(spark, meta, StagePaths(str(tmp_path / "b")))
    both_present = meta.where("id IS NOT NULL AND duration IS NOT NULL").select(canonical_id("id").alias("id"))
    plain_ids = plain.join(both_present.distinct(), "id", "left_semi")
    assert plain_ids.exceptAll(filled.join(both_present.distinct(), "id", "left_semi")).count() == 0
    null_ids = meta.where("id IS NULL").count()
    assert filled.count() >= plain.count()
    generated = filled.join(meta.select(canonical_id("id").alias("id")), "id", "left_anti")
    assert generated.count() <= null_ids
    durations = filled.join(plain, "id", "left_anti").select("duration").collect()
    assert all(d.duration is not None and d.duration >= 0 for d in durations)


def test_watch_time_with_backfill_adds_rating_pairs(spark, sf001):
    both = loading.watch_time_with_backfill(spark, sf001)
    live = watching.watch_time_stage(spark, sf001)
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet").where("rating IS NOT NULL")
    rated_pairs = ratings.select(canonical_id(F.col("user_id").cast("string")).alias("user_id"),
                                 canonical_id(F.col("movie_id").cast("string")).alias("movie_id")).distinct()
    # every rated pair shows up, with a non-negative metric
    assert rated_pairs.join(both, ["user_id", "movie_id"], "left_anti").count() == 0
    assert both.where("metric < 0").count() == 0
    # live pairs that no rating touches keep their value
    untouched = live.join(rated_pairs, ["user_id", "movie_id"], "left_anti")
    assert untouched.exceptAll(both).count() == 0


def test_ids_stay_unique_over_repeated_loads(spark, sf0001, tmp_path):
    ratings = read_table(spark, sf0001, "ratings")
    now = F.lit("2024-04-01 00:00:00").cast("timestamp")
    for _ in range(2):
        events = loading.backfill_events(spark, ratings, f"{tmp_path}/b", f"{tmp_path}/q", now)
        views = loading.load_views_progress(spark, ratings, "twice_loaded", f"{tmp_path}/w", load_time=now)
    for table in (events, views):
        assert table.count() == table.select("id").distinct().count() > 0
