"""Trade and shares stored by key: the same results without further shuffles of trade."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catchflow.operators import allocation
from catchflow.plans import reports
from catchflow.plans.jobs import Pipeline
from matching import differences


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pipeline(spark, odd_dir):
    return Pipeline(spark, odd_dir)


@pytest.fixture(scope="module")
def stored(pipeline):
    """Odd trade and shares that are too many to broadcast, stored by key."""
    return allocation.stored_by_key(pipeline.eligible, allocation.share_lookup(pipeline.shares, max_rows=0))


REPORTS = {
    "totals": lambda e, s: allocation.allocated_totals(e, s, ["importer_iso3c"]).groupBy("year", "importer_iso3c", "zone_iso3").agg(
        F.sum("live_weight_t")),
    "records": allocation.allocate_trade,
    "unmatched": allocation.unmatched_trade,
    "balance": lambda e, s: allocation.balance_terms(e, s).groupBy("year", "source_country_iso3c").agg(
        F.sum("original_t"), F.sum("rows"), F.sum("split_rows"), F.sum("lost_t")),
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_equal_those_of_broadcast_shares(pipeline, stored, name):
    got, want = REPORTS[name](*stored), REPORTS[name](pipeline.eligible, pipeline.share_lookup)
    assert got.columns == want.columns
    assert not differences([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_later_reports_do_not_shuffle_trade(spark, stored):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [_plan(df) for df in (allocation.allocate_trade(*stored), allocation.unmatched_trade(*stored),
                                      allocation.allocated_totals(*stored, ["importer_iso3c"]))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for plan in plans:
        assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_a_key_with_most_of_the_trade_is_spread(spark, stored):
    trade = [(2019, "CHN", "PER", f"I{i % 90}", "gadus morhua", "230120", "marine", "capture", float(i)) for i in range(3000)]
    eligible = spark.createDataFrame(trade, stored[0].select(*[c for c in stored[0].columns if not c.startswith("_")]).schema)
    keyed, _ = allocation.stored_by_key(eligible, stored[1])
    parts = [r["count"] for r in keyed.groupBy("_k_part").count().collect()]
    assert len(parts) == allocation.KEY_PARTS and max(parts) < 2 * len(trade) / allocation.KEY_PARTS


def test_broadcast_shares_need_no_stored_trade(pipeline):
    assert allocation.stored_by_key(pipeline.eligible, pipeline.share_lookup) == (pipeline.eligible, pipeline.share_lookup)


def test_rows_are_gathered_by_year_before_they_multiply(spark, pipeline, stored):
    plan = _plan(allocation.allocate_trade(pipeline.eligible, pipeline.share_lookup, by_year=True))
    # Plans are printed from the last step to the first.
    assert 0 <= plan.index("Generate explode") < plan.index("Exchange")
    # Joined by key, each row holds all its zones: it is not moved again.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(allocation.allocate_trade(*stored, by_year=True))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Generate explode" in plan and "Exchange" not in plan


def test_shares_of_small_keys_are_stored_once(pipeline, stored):
    copies = stored[1].table.groupBy("_s_year", "_s_flag", "_s_sciname").count()
    assert {r["count"] for r in copies.select("count").distinct().collect()} <= {1, allocation.KEY_PARTS}
    assert copies.where("count = 1").count() > copies.count() / 2


def test_the_summary_of_stored_trade_moves_no_split_rows(spark, stored):
    eligible, shares = stored
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" not in _plan(reports.allocated_summary(allocation.with_product_tag(eligible), shares))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
