"""Published lists: latest per user, lookups, import/validate/publish/export."""

from __future__ import annotations

import ast

import pytest
from pyspark.sql import functions as F

from reelwise.operators import lookup, validation
from reelwise.plans import serving
from reelwise.settings import NIL_UUID
from reelwise.sources import history as history_io
from reelwise.sources import newest_lists
from tests.oracle import assert_same_rows, duckdb_over


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize(
    "job,sql",
    [
        (serving.latest_per_user, serving.LATEST_PER_USER_SQL),
        (serving.history_find, serving.HISTORY_FIND_SQL),
        (serving.recs_lookup, serving.RECS_LOOKUP_SQL),
        (serving.recs_csv_export, serving.RECS_CSV_EXPORT_SQL),
    ],
)
def test_serving_jobs_match_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)


# Letters stand for made-up user and movie UUIDs.
A, B, C, D = (f"{c * 8}-0000-4000-8000-{c * 12}" for c in "abcd")
X, Y, Z, P, Q = (f"{c * 8}-1111-4111-8111-{c * 12}" for c in "12345")


def _history(spark, runs):
    rows = []
    for run_id, docs in runs:
        for i, (user, movies) in enumerate(docs):
            rows.append((f"{run_id:012d}{i:012d}", run_id, user, movies))
    return spark.createDataFrame(rows, "doc_id string, run_id long, user_id string, movies_id array<string>")


def test_lookup_hand_case(spark):
    run1 = (1, [(A, [X]), (B, [Y]), (C, [X]), (NIL_UUID, [P])])
    run2 = (2, [(A, [Z]), (C, []), (NIL_UUID, [Q])])
    requests = spark.createDataFrame(
        [(1, A.upper()), (2, "{" + B + "}"), (3, "urn:uuid:" + C), (4, D.replace("-", "")), (5, "anonymous")],
        "request_id long, user_id string",
    )
    got = {r.request_id: (r.requested_user_id, r.user_id, r.movies_id)
           for r in serving.run_lookup(requests, _history(spark, [run1, run2])).collect()}
    assert got == {
        1: (A, A, [Z]),
        2: (B, B, [Y]),
        3: (C, NIL_UUID, [Q]),
        4: (D, NIL_UUID, [Q]),
    }
    no_nil = _history(spark, [(1, [(A, [X])])])
    only = serving.run_lookup(requests.where("request_id = 4"), no_nil).collect()
    assert [(r.user_id, r.movies_id) for r in only] == [(NIL_UUID, [])]


def _brute_parse(text):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text.strip())
    except Exception:
        return None
    if isinstance(value, list) and all(isinstance(v, str) for v in value):
        return value
    return None


def test_import_matches_brute_force(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/precomputed_recs.parquet")
    got = serving.import_lists(raw).collect()
    want = [(r.user_id, _brute_parse(r.movies_id)) for r in raw.select("user_id", "movies_id").collect()]
    assert sorted(map(repr, ((r.user_id, r.movies_id) for r in got))) == sorted(map(repr, want))


def test_import_odd_texts(spark):
    # made-up list texts, including broken ones
    texts = ["['a', 'b']", ' [ "x" ,  "y" ] ', '["a","b"', None, '{"a":1}', "[]", '["a"] junk',
             "[1, 2]", '["it\'s", "a \\"q\\""]', "['A',\n 'b']"]
    df = spark.createDataFrame([("u", t) for t in texts], "user_id string, movies_id string")
    got = [r.movies_id for r in serving.import_lists(df).collect()]
    assert got == [["a", "b"], ["x", "y"], None, None, None, [], None, None, ["it's", 'a "q"'], ["A", "b"]]


def test_validate_lists(spark):
    lists = spark.createDataFrame(
        [(A.upper(), [X.upper(), "{" + Y + "}"]), ("anonymous", [X]), (B, [X, "296"]), (C, None)],
        "user_id string, movies_id array<string>",
    )
    kept, rejected = validation.validate_recommendations(lists)
    assert sorted((r.user_id, r.movies_id) for r in kept.collect()) == [(A, [X, Y]), (C, [])]
    assert rejected.count() == 2


def test_publish_keeps_other_runs_and_retry_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "history")
    first = spark.createDataFrame([(A, [X])], "user_id string, movies_id array<string>")
    second = spark.createDataFrame([(B, [Y]), (C, [Z])], "user_id string, movies_id array<string>")
    serving.publish(spark, first, path, 1)
    serving.publish(spark, second, path, 2)
    serving.publish(spark, second, path, 2)
    stored = history_io.read_history(spark, path)
    assert stored.schema["run_id"].dataType.typeName() == "long"
    rows = sorted((r.run_id, r.user_id) for r in stored.collect())
    assert rows == [(1, A), (2, B), (2, C)]


def test_export_import_round_trip(spark, sf001, tmp_path):
    hist = spark.read.parquet(f"{sf001}/recommendation_history.parquet")
    history_io.export_csv(hist, str(tmp_path / "csv"))
    back = history_io.read_exported_csv(spark, str(tmp_path / "csv"))
    parsed = back.select("run_id", "user_id", lookup.parse_list_text(F.col("movies_id")).alias("movies_id"))
    assert parsed.exceptAll(hist.select("run_id", "user_id", "movies_id")).count() == 0
    assert hist.select("run_id", "user_id", "movies_id").exceptAll(parsed).count() == 0
    header = open(next(p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv"))).readline()
    assert header.strip() == "run_id,user_id,movies_id"


def test_export_keeps_unusual_ids(spark, tmp_path):
    # made-up ids
    rows = [(1, " a b ", ["x"]), (1, "", []), (2, None, [" y\n", 'q"']), (3, 'line\nbreak, "quoted"\r\n', ["x"]), (4, "\\", ["x"])]
    hist = spark.createDataFrame(rows, "run_id long, user_id string, movies_id array<string>")
    history_io.export_csv(hist, str(tmp_path / "csv"))
    back = history_io.read_exported_csv(spark, str(tmp_path / "csv"))
    found = back.select("run_id", "user_id", lookup.parse_list_text(F.col("movies_id")).alias("movies_id")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


def test_newest_lists_follow_the_history(spark, tmp_path):
    path, newest = str(tmp_path / "history"), str(tmp_path / "newest")

    def lists(*rows):
        return spark.createDataFrame(rows, "user_id string, movies_id array<string>")

    def stored():
        return {r.user_id: (r.run_id, r.movies_id) for r in newest_lists.read_newest(spark, newest).collect()}

    serving.publish(spark, lists((A, [X]), (B, [X])), path, 1)
    serving.publish(spark, lists((B, [Y]), (C, [Y])), path, 2, newest_path=newest)
    assert stored() == {A: (1, [X]), B: (2, [Y]), C: (2, [Y])}
    # run 3 is stored by a job that ends before it updates the table; run 4 makes up for it
    serving.publish(spark, lists((A, [Z])), path, 3)
    serving.publish(spark, lists((B, []), (D, [P])), path, 4, newest_path=newest)
    assert stored() == {A: (3, [Z]), B: (4, []), C: (2, [Y]), D: (4, [P])}
    # published again without two of its users, who get their older list or none
    serving.publish(spark, lists((C, [Q])), path, 4, newest_path=newest)
    assert stored() == {A: (3, [Z]), B: (2, [Y]), C: (4, [Q])}
    # an old run comes late
    serving.publish(spark, lists((A, [P]), (D, [P])), path, 0, newest_path=newest)
    assert stored() == {A: (3, [Z]), B: (2, [Y]), C: (4, [Q]), D: (0, [P])}


def test_lookup_reads_only_the_folders_of_its_users(spark, tmp_path):
    path, newest = str(tmp_path / "history"), str(tmp_path / "newest")
    users = [f"{i:08x}-0000-4000-8000-000000000000" for i in range(2000)]
    serving.publish(spark, spark.createDataFrame([(u, [X]) for u in users], "user_id string, movies_id array<string>"), path, 1,
                    newest_path=newest)
    wanted = spark.createDataFrame([(users[7],), (D,)], "user_id string")
    found = newest_lists.read_newest(spark, newest, wanted)
    assert [(r.user_id, r.movies_id) for r in found.collect()] == [(users[7], [X])]
    assert len({r[0] for r in found.select(F.input_file_name()).collect()}) == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan.replace("isnotnull(bucket), ", "") and "history" not in plan


def test_published_lists_are_served(spark, sf001):
    got = {r.request_id: (r.user_id, r.movies_id) for r in serving.recs_publish_and_serve(spark, sf001).collect()}
    new = {r.user_id: r.movies_id for r in serving.recs_validate(spark, sf001).collect()}
    old = {r.request_id: r for r in serving.recs_lookup(spark, sf001).collect()}
    assert got.keys() == old.keys() and any(r.requested_user_id in new for r in old.values())
    for request, before in old.items():
        own = new.get(before.requested_user_id, before.movies_id if before.user_id == before.requested_user_id else [])
        nil = new.get(NIL_UUID) or next((r.movies_id for r in old.values() if r.user_id == NIL_UUID), None)
        assert got[request] == ((before.requested_user_id, own) if own else (NIL_UUID, nil))
