"""Test the physical plan properties that jobs depend on to run at scale."""

import re

import pytest

from salestrata.datasets import ORDERS
from salestrata.operators.versions import drop_unchanged_rows
from salestrata.plans import gold
from salestrata.queries import audits, checks, reports, timeline
from salestrata.queries.common import read_current_values, history

# Maximum number of shuffles allowed for each job that returns a lazy plan.
SHUFFLE_BUDGETS = {
    timeline.state_as_of: 1,
    timeline.order_changes: 2,
    timeline.daily_sales_restatement: 2,
    timeline.tier_migration: 4,
    checks.dq_null_rate: 2,
    audits.not_null_failures: 1,
    audits.revenue_reconciliation: 5,
    reports.customer_moving_average: 3,
    reports.rolling_unique_customers: 5,
    reports.sales_by_region_at_order_time: 4,
    reports.sales_by_region_category: 8,
}


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("job", SHUFFLE_BUDGETS, ids=lambda job: job.__name__)
def test_plans_stay_in_jvm_and_within_shuffle_budget(
    spark, small_extract, plan_of, job
):
    plan = plan_of(job(spark, small_extract))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop|Broadcast", plan)
    assert plan.count("Exchange") <= SHUFFLE_BUDGETS[job]


def test_partial_deduplication_runs_before_shuffle(spark, small_extract, plan_of):
    plan = plan_of(read_current_values(spark, small_extract, ORDERS))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_daily_sales_pushes_down_filter_prunes_columns_and_avoids_expand(
    spark, small_extract, plan_of
):
    plan = plan_of(gold.daily_sales(read_current_values(spark, small_extract, ORDERS)))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    assert "_source_file" not in plan and "Expand" not in plan


def test_compaction_shuffles_once(spark, small_extract, plan_of):
    compacted = drop_unchanged_rows(
        history(spark, small_extract, ORDERS), ORDERS.key, ORDERS.attributes
    )
    assert plan_of(compacted).count("Exchange") == 1
