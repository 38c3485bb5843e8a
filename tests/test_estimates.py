"""Test that approximate aggregates stay within their stated error bounds of the exact result."""

from collections import defaultdict
from datetime import timedelta

from salestrata.datasets import DATASETS
from salestrata.queries import checks, reports
from salestrata.queries.common_sql import LAYER_CTES, entity_name
from tests.comparing import to_multiset, run_sql


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_unique_customers_per_period(spark, extract):
    query = "SELECT order_date, customer_id FROM current_orders WHERE order_date IS NOT NULL"
    customers_by_period = defaultdict(list)
    for day, customer_id in run_sql(extract, f"{LAYER_CTES} {query}")[1]:
        week_start = day - timedelta(days=day.weekday())
        month_start = day.replace(day=1)
        for period in (
            ("day", day),
            ("week", week_start),
            ("month", month_start),
            ("all", None),
        ):
            customers_by_period[period].append(customer_id)

    rows = reports.approx_unique_customers(spark, extract).collect()

    assert to_multiset(row[:2] for row in rows) == to_multiset(customers_by_period)
    for row in rows:
        customer_ids = customers_by_period[row.grain, row.period_start]
        assert row.total_orders == len(customer_ids)
        assert_close_count(row.approx_customers, len(set(customer_ids) - {None}))


def test_approx_value_percentiles(spark, extract):
    query = """
        SELECT region, 'order_value', list(amount::DOUBLE)
        FROM current_orders JOIN current_customers USING (customer_id)
        WHERE amount IS NOT NULL GROUP BY 1
        UNION ALL SELECT region, 'lifetime_value', list(lifetime_value) FROM customer_ltv GROUP BY 1
    """
    values_by_group = {
        (region, metric): values
        for region, metric, values in run_sql(extract, LAYER_CTES + query)[1]
    }

    rows = reports.approx_value_percentiles(spark, extract).collect()

    expected_keys = [
        (*group, pct) for group in values_by_group for pct in (25, 50, 75, 90, 99)
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected_keys)
    for row in rows:
        values = values_by_group[row.region, row.metric]
        rank = row.pct / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert row.n_values == len(values) and row.approx_value in values
        assert sum(x < row.approx_value for x in values) <= rank + tolerance
        assert sum(x <= row.approx_value for x in values) >= rank - tolerance


def test_approx_column_profile(spark, extract):
    profiles = {
        row[:2]: row for row in checks.approx_column_profile(spark, extract).collect()
    }

    assert len(profiles) == 15
    for dataset in DATASETS:
        for column in dataset.columns:
            value_counts = to_multiset(
                run_sql(extract, f"SELECT {column} FROM {entity_name(dataset)}_loads")[
                    1
                ]
            )
            row = profiles[dataset.name, column]
            assert (row.total_rows, row.null_rows) == (
                value_counts.total(),
                value_counts[(None,)],
            )
            assert_close_count(
                row.approx_distinct, len(value_counts.keys() - {(None,)})
            )
