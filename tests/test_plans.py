"""Physical plans: no Python in the hot path, regex work only on distinct labels,
and scoped jobs prune their scans."""

from __future__ import annotations

from catchflow.plans import jobs
from catchflow.plans.jobs import Pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, small_dir):
    p = Pipeline(spark, small_dir)
    for df in (p.clean, p.allocated, p.fishmeal, jobs.fishmeal_zones_top_importers(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_nested_loop_join_only_matches_labels(spark, small_dir):
    plan = _plan(Pipeline(spark, small_dir).allocated)
    for line in plan.splitlines():
        if "NestedLoopJoin" in line:
            assert "RLIKE" in line
    assert "CartesianProduct" not in plan


def _pushed_filters(df) -> list[tuple[str, str]]:
    """(scanned columns, pushed filters) of every file scan in the physical plan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = []
    for i in range(leaves.size()):
        node = leaves.apply(i)
        if node.nodeName().startswith("Scan parquet"):
            metadata = node.metadata()
            scans.append((node.output().toString(), metadata.get("PushedFilters").get()))
    return scans


def test_scoped_jobs_push_filters_into_the_scans(spark, small_dir):
    # The shares are stored before trade meets them, so the catch scan is in
    # the plan of the shares and the trade scan in the plan of the allocation.
    p = Pipeline(spark, small_dir, years=[2019], flags=["CHN"])
    trade = [pushed for columns, pushed in _pushed_filters(p.allocated) if "source_country_iso3c" in columns]
    catch = [pushed for columns, pushed in _pushed_filters(p.shares) if "country_iso3_alpha" in columns]
    assert trade and catch
    for pushed in trade:
        assert "EqualTo(year,2019)" in pushed
        assert "EqualTo(source_country_iso3c,CHN)" in pushed
        assert "EqualTo(habitat,marine)" in pushed and "EqualTo(method,capture)" in pushed
    for pushed in catch:
        assert "EqualTo(year,2019)" in pushed


def test_allocation_streams_trade_without_a_shuffle(spark, small_dir):
    plan = _plan(Pipeline(spark, small_dir).allocated)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
