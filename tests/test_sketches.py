"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import pytest

from procurelens.plans import sketches
from procurelens.plans.shared_sql import CLEAN_TABLES_CTES
from tests.support import collect_rows, run_sql, arrow_to_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def check_quantiles(estimates, values_by_group, quantiles):
    assert {row[0] for row in estimates} == set(values_by_group)
    for group, count, *group_estimates in estimates:
        values = values_by_group[group]
        assert count == len(values) and group_estimates == sorted(group_estimates)
        for quantile, estimate in zip(quantiles, group_estimates, strict=True):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * count - 1
            )


def test_order_value_cutoffs(spark, data_dir):
    values_sql = f"""{CLEAN_TABLES_CTES}
        SELECT scope, list(total_value_usd::DOUBLE)
        FROM (SELECT unnest(['all', fiscal_year::TEXT]) AS scope, total_value_usd FROM po)
        WHERE scope IS NOT NULL AND total_value_usd IS NOT NULL GROUP BY ALL"""
    estimates = collect_rows(sketches.approx_order_value_cutoffs(spark, data_dir))
    check_quantiles(
        estimates, dict(arrow_to_tuples(run_sql(data_dir, values_sql))), [0.5, 0.9]
    )


def test_stock_cover_quartiles(spark, data_dir):
    values_sql = f"""{CLEAN_TABLES_CTES}
        SELECT plant_id, list(days_of_stock::DOUBLE) FROM inv WHERE days_of_stock IS NOT NULL GROUP BY ALL"""
    estimates = collect_rows(sketches.approx_stock_cover_quartiles(spark, data_dir))
    check_quantiles(
        estimates,
        dict(arrow_to_tuples(run_sql(data_dir, values_sql))),
        [0.25, 0.5, 0.75],
    )


def test_sourcing_breadth(spark, data_dir):
    counts_sql = """SELECT plant_id, fiscal_year, count(DISTINCT supplier_id), count(DISTINCT product_id)
                FROM fact_purchase_orders GROUP BY ALL"""
    expected = {
        row[:2]: row[2:] for row in arrow_to_tuples(run_sql(data_dir, counts_sql))
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(sketches.approx_sourcing_breadth(spark, data_dir))
    }
    assert estimates == {
        group: pytest.approx(exact, rel=0.05) for group, exact in expected.items()
    }
