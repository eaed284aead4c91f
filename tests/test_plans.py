"""Physical-plan properties that keep the jobs cheap on large inputs."""

from __future__ import annotations

import pytest
from reelwise.plans import ingesting, reporting, serving, training, watching

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_one_column_and_uses_top_k(spark, sf001):
    plan = plan_of(reporting.top_movies_by_views(spark, sf001))
    assert "ReadSchema: struct<movie_id:bigint>" in plan or "struct<movie_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("HashAggregate") >= 2  # partial before the exchange, final after


def test_history_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(serving.history_find(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id," in plan


def test_watch_time_aggregates_before_the_shuffle(spark, sf001):
    plan = plan_of(watching.watch_time(spark, sf001))
    exchange = plan.index("Exchange")
    assert "Aggregate" in plan[exchange:]  # a partial aggregate feeds the exchange


@pytest.mark.parametrize("job", [
    watching.watch_time, reporting.top_users_by_progress, serving.recs_lookup,
    serving.latest_per_user, ingesting.event_validate, ingesting.event_json_decode,
    training.train_validation_split,
])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_lookup_has_no_cartesian_product(spark, sf001):
    plan = plan_of(serving.recs_lookup(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
