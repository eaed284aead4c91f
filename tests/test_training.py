"""Ids, codes, candidate pairs, split and recommendation-list laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelwise.operators import dictionary, model
from reelwise.plans import training, watching
from reelwise.settings import NIL_UUID
from tests.oracle import assert_same_rows, duckdb_over


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize(
    "job,sql",
    [
        (training.distinct_ids, training.DISTINCT_IDS_SQL),
        (training.id_dictionary, training.ID_DICTIONARY_SQL),
        (training.ids_encode, training.IDS_ENCODE_SQL),
        (training.candidate_pairs, training.CANDIDATE_PAIRS_SQL),
        (training.unseen_pairs, training.UNSEEN_PAIRS_SQL),
    ],
)
def test_training_jobs_match_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)


def test_dictionary_order_example(spark):
    ids = spark.createDataFrame([("movie", x) for x in ["b", "10", "a", "B", "2"]], "kind string, id string")
    got = {r.id: r.idx for r in dictionary.id_dictionary(ids).collect()}
    assert got == {"10": 0, "2": 1, "B": 2, "a": 3, "b": 4}


def test_dense_index_many_partitions(spark):
    df = spark.range(5000).select(F.format_string("k%05d", F.col("id")).alias("k"))
    out = dictionary.dense_index(df.repartition(13), "k", "idx", partitions=7)
    rows = out.collect()
    assert sorted(r.idx for r in rows) == list(range(5000))
    assert all(int(r.k[1:]) == r.idx for r in rows)


def test_encode_decode_round_trip(spark, sf001):
    rows = training.training(spark, sf001)
    codes = dictionary.id_dictionary(dictionary.distinct_ids(rows))
    back = dictionary.decode_ids(dictionary.encode_ids(rows, codes), codes)
    assert back.select("user_id", "movie_id", "metric").exceptAll(rows).count() == 0
    assert rows.exceptAll(back.select("user_id", "movie_id", "metric")).count() == 0


def test_split_is_repeatable_and_near_sixty_percent(spark, sf001):
    a = training.train_validation_split(spark, sf001)
    rows = a.collect()
    n = len(rows)
    share = sum(r.split == "train" for r in rows) / n
    assert abs(share - 0.6) <= 4 * math.sqrt(0.24 / n)
    b = model.split(training.training(spark, sf001).repartition(5).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0


def test_page_covers_every_row_once(spark, sf001):
    from reelwise.operators.engagement import watch_time

    w = watch_time(spark.read.parquet(f"{sf001}/movie_frame.parquet"))
    total = w.count()
    seen = []
    for offset in range(0, total, 1000):
        seen += [(r.user_id, r.movie_id) for r in dictionary.page(w, ["user_id", "movie_id"], offset, 1000, top_k_limit=2000).collect()]
    assert len(seen) == total == len(set(seen))
    assert seen == sorted(seen)


def test_recommend_lists_laws(spark, sf001):
    rows = training.training(spark, sf001)
    lists = training.build_lists(spark, rows).collect()
    seen = {(r.user_id, r.movie_id) for r in rows.collect()}
    movies = {m for _, m in seen}
    users = {u for u, _ in seen}
    by_user = {r.user_id: r.movies_id for r in lists}
    assert len(by_user) == len(lists)
    anon = [r.movie_id for r in watching.anonymous_top_movies(spark, sf001).orderBy("rank").collect()]
    assert by_user.pop(NIL_UUID) == anon
    for u, ms in by_user.items():
        assert u in users
        unseen = {m for m in movies if (u, m) not in seen}
        assert len(ms) == min(10, len(unseen)) and len(set(ms)) == len(ms)
        assert set(ms) <= unseen
    expected_users = {u for u in users if any((u, m) not in seen for m in movies)}
    assert set(by_user) == expected_users


def test_tuned_model_beats_mean_on_hold_out(spark, sf001, tmp_path):
    rows = training.training(spark, sf001)
    grid = [model.AlsParams(5, reg, 5, 10.0) for reg in (0.1, 1.0, 10.0)]
    training.run_tuning(spark, rows, str(tmp_path), grid)
    best = model.resolve_params(spark, None, f"{tmp_path}/als_trials")
    labelled = model.split(rows)
    enc = training.encode(labelled)
    coded = dictionary.encode_ids(labelled, enc.codes)
    train = coded.where("split = 'train'").select("user_idx", "movie_idx", "metric")
    validation = coded.where("split = 'validation'")
    scored = model.score(model.fit(train, best), validation)
    err = model.rmse(scored).first()["rmse"]
    assert err < model.mean_baseline_rmse(train, scored)


def test_tuning_small_grid_stores_best(spark, sf001, tmp_path):
    grid = [model.AlsParams(5, 0.1, 5, 10.0), model.AlsParams(5, 0.1, 5, 40.0), model.AlsParams(10, 1.0, 5, 10.0)]
    trials = training.run_tuning(spark, training.training(spark, sf001), str(tmp_path), grid).orderBy("trial").collect()
    assert [t.trial for t in trials] == [0, 1, 2]
    assert trials[0].rmse == trials[1].rmse
    assert sum(t.best for t in trials) == 1
    best = min((t for t in trials), key=lambda t: (t.rmse, t.trial))
    assert best.best
    stored = model.load_best(spark, f"{tmp_path}/als_trials")
    assert stored == model.AlsParams(best.rank, best.regular, best.iter, best.alpha)


def test_tuning_fails_without_finite_error(spark):
    # a validation set the model cannot score: every rmse is NaN
    train = spark.createDataFrame([(0, 0, 1.0), (1, 1, 0.5)], "user_idx int, movie_idx int, metric double")
    validation = spark.createDataFrame([(7, 7, 1.0)], "user_idx int, movie_idx int, metric double")
    with pytest.raises(RuntimeError):
        model.tune(train, validation, [model.AlsParams()])


def test_best_unseen_matches_brute_force_scoring(spark, sf0001):
    import numpy as np

    from reelwise.operators import recommend

    rows = training.training(spark, sf0001)
    enc = training.encode(rows)
    fitted = model.fit(enc.coded)
    got = {r.user_idx: list(r.movies) for r in recommend.best_unseen(fitted, enc.coded, 10).collect()}
    users = {r.id: np.array(r.features, dtype=np.float32) for r in fitted.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float32) for r in fitted.itemFactors.collect()}
    seen = {}
    for r in enc.coded.collect():
        seen.setdefault(r.user_idx, set()).add(r.movie_idx)
    for u, uf in users.items():
        scored = sorted((-float(np.dot(uf, f)), m) for m, f in items.items() if m not in seen.get(u, set()))
        want = [m for _, m in scored[:10]]
        if not want:
            assert u not in got
            continue
        assert got[u] == want, u


@pytest.mark.parametrize("movies_sent", [10_000, 900])
def test_bounded_search_is_exact_and_skips_most_pairs(spark, movies_sent):
    import numpy as np

    from reelwise.operators import recommend

    class Fitted:
        """Made-up factors: few movies are liked a lot, some score alike, some users like nothing."""

        draw = np.random.default_rng(4)
        users = draw.integers(0, 4, (300, 6)) * (draw.random((300, 1)) > 0.05)
        items = draw.integers(0, 5, (3000, 6)) * (10 / (1 + draw.permutation(3000) // 3))[:, None].round(1)
        userFactors = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(users.astype(float))], "id int, features array<float>")
        itemFactors = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(items.astype(float))], "id int, features array<float>")

    pairs = [(u, m) for u in range(300) for m in {(u * k * k) % 3000 for k in range(1, 2 + u % 40)}] + [(7, m) for m in range(3000)]
    coded = spark.createDataFrame(pairs, "user_idx int, movie_idx int")
    got = {r.user_idx: r.movies for r in recommend.best_unseen(Fitted, coded, 10, movies_sent).collect()}
    seen = {u: {m for v, m in pairs if v == u} for u in range(300)}
    scores = Fitted.users @ Fitted.items.astype(np.float32).astype(np.float64).T
    want = {u: sorted((m for m in range(3000) if m not in seen[u]), key=lambda m: (-scores[u, m], m))[:10] for u in range(300) if u != 7}
    assert got == want
    catalog = recommend.Catalog(np.arange(3000), Fitted.items)
    catalog.best(Fitted.users, np.zeros(0, np.int64), np.zeros(0, np.int64), 10)
    assert catalog.scored < scores.size / 4


def test_stored_tuning_is_used_for_the_same_tables(spark, sf0001, tmp_path):
    from reelwise.settings import model_store

    store = model_store(spark, sf0001)
    assert store == model_store(spark, sf0001 + "/")
    assert store != model_store(spark, sf0001 + "x")
    grid = [model.AlsParams(5, 1.0, 5, 10.0), model.AlsParams(10, 0.1, 5, 10.0)]
    trials = training.run_tuning(spark, training.training(spark, sf0001), str(tmp_path), grid,
                                 store=str(tmp_path / "store")).collect()
    best = next(t for t in trials if t.best)
    chosen = model.resolve_params(spark, None, str(tmp_path / "store" / "als_trials"))
    assert chosen == model.AlsParams(best.rank, best.regular, best.iter, best.alpha)
    assert model.resolve_params(spark, model.AlsParams(7, 2.0, 3, 1.0), str(tmp_path / "store" / "als_trials")) \
        == model.AlsParams(7, 2.0, 3, 1.0)
    assert model.resolve_params(spark, None, str(tmp_path / "missing")) == model.AlsParams()


def test_deep_pages_of_a_large_table_hold_every_row_once(spark):
    df = spark.range(400_000).select(F.xxhash64("id").alias("k"), "id")
    want = [r.k for r in df.select("k").orderBy("k").collect()]
    for offset in (99_995, 150_000, 399_995):
        assert [r.k for r in dictionary.page(df, ["k"], offset, 10).collect()] == want[offset:offset + 10]
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        codes = dictionary.dense_index(df, "k", "idx").agg(F.min("idx"), F.max("idx"), F.countDistinct("idx")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(codes) == (0, 399_999, 400_000)


def test_lists_obey_the_tie_rule_with_any_number_of_blocks(spark, sf001):
    import numpy as np

    from reelwise.operators import recommend

    enc = training.encode(training.training(spark, sf001))
    seen = {r.user_idx: set(r.m) for r in enc.coded.groupBy("user_idx").agg(F.collect_set("movie_idx").alias("m")).collect()}
    for blocks in (1, 4):
        fitted = model.fit(enc.coded, blocks=blocks)
        items = {r.id: np.array(r.features, dtype=np.float32) for r in fitted.itemFactors.collect()}
        flat = [r.id for r in fitted.userFactors.collect() if not any(r.features)]
        got = {r.user_idx: list(r.movies) for r in recommend.best_unseen(fitted, enc.coded, 10).collect()}
        assert set(got) == {u for u, s in seen.items() if len(s) < len(items)}
        assert all(got[u] == [m for m in sorted(items) if m not in seen[u]][:10] for u in flat if u in got)
        assert all(len(set(m)) == min(10, len(items) - len(seen[u])) and not seen[u] & set(m) for u, m in got.items())
    enc.release()


def test_pages_continue_from_the_last_row(spark):
    rows = [(a, b) for a in (None, "", "a", "b") for b in (None, -1, 0, 7)]
    df = spark.createDataFrame(rows, "a string, b int").repartition(3)
    want = [tuple(r) for r in df.orderBy("a", "b").collect()]
    seen = [tuple(r) for r in dictionary.page(df, ["a", "b"], 0, 3).collect()]
    while more := dictionary.page_after(df, ["a", "b"], seen[-1], 3).collect():
        seen += map(tuple, more)
    assert seen == want
    plan = dictionary.page_after(df, ["a", "b"], seen[5], 3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
