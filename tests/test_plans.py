"""Physical plans stay on the fast paths: no cartesian products, no nested-loop
joins and no row-at-a-time Python UDFs."""

import pytest

from lakeshore.plans import recommend, retail, scd2, slots

QUERIES = [
    retail.valid_by_day, retail.daily_run, retail.lost_sales, retail.rate_conflicts,
    retail.top_products_usd, retail.vendor_running_usd, retail.late_arrivals, retail.hold_by_day,
    scd2.snapshot_history, scd2.snapshot_value_compare, scd2.merge_replay, scd2.member_as_of,
    scd2.change_summary, scd2.oppty_status_transitions, scd2.member_history_audit,
    slots.subscription_check, slots.find_slots, slots.new_openings, slots.first_alert, slots.alerts,
    recommend.recommend_titles, recommend.missing_lookups, recommend.learned_similarity,
    
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__module__.split(".")[-1] + "." + q.__name__ for q in QUERIES])
def test_plan_has_no_slow_operators(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for name in FORBIDDEN:
        assert name not in plan, name
