"""Physical plan shapes the jobs rely on for scale."""

from mentiongraph import queries as q
from mentiongraph.plans.inputs import RawTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_is_a_broadcast_hash_join_without_python(spark, small_dir):
    plan = _plan(RawTables(spark, small_dir).mentions)
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_year_filter_reaches_the_parquet_scan(spark, small_dir):
    plan = _plan(q.daily_revenue(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2019-01-01)" in plan


def test_classification_adds_no_shuffle(spark, small_dir):
    t = RawTables(spark, small_dir)
    for df in t.classified_sources().values():
        plan = _plan(df)
        # The only exchange allowed is the rebalance of a narrow scan.
        assert "hashpartitioning" not in plan
        assert not any(node in plan for node in PYTHON_NODES)
