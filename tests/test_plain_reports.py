"""Test reports against pure Python references on edge-case data with many ties and rounding midpoints."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from fractions import Fraction

import pytest

from procurelens.plans.quality import quality_profile
from procurelens.registry import discover_queries
from procurelens.schema import DISRUPTIONS
from tests.plain_reports import ReferenceReports
from tests.support import assert_same_rows, collect_rows, write_tables

REPORT_NAMES = [name for name in vars(ReferenceReports) if not name.startswith("_")]


def normalise_rows(rows):
    """Convert integers and decimals to Fraction so that equal rows sort consistently."""
    return [
        tuple(
            Fraction(value) if isinstance(value, int | Decimal) else value
            for value in row
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Run the selected reports concurrently, since a single report on this little data leaves most cores idle."""
    items = [
        item
        for item in request.session.items
        if item.originalname == "test_equals_plain_python"
    ]
    queries = discover_queries()
    pool = ThreadPoolExecutor(6)

    def run_report(name):
        return collect_rows(queries[name](spark.newSession(), awkward_dir))

    yield {
        name: pool.submit(run_report, name)
        for name in (item.callspec.params["name"] for item in items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def plain(awkward_dir):
    return ReferenceReports(awkward_dir)


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_equals_plain_python(results, plain, name):
    expected = normalise_rows(getattr(plain, name)())
    assert expected
    assert_same_rows(normalise_rows(results[name].result()), expected)


def test_quality_profile_counts_each_violation_type(spark, tmp_path):
    values = [
        "D1",
        "S1",
        "Strike",
        "Low",
        "2024-03-01",
        "2024-03-02",
        1,
        2024,
        3,
        5,
        "Y",
        "N",
    ]
    valid = dict(zip(DISRUPTIONS.columns, values, strict=True))
    violations = [
        {"severity": None},
        {"severity": "low"},
        {"disruption_type": "x" * 41},
        {"end_date": "2024-02-29"},
    ]
    invalid_rows = [
        valid | violation | {"disruption_id": f"F{i}"}
        for i, violation in enumerate(violations)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            DISRUPTIONS: [
                valid,
                valid,
                valid,
                valid | {"fiscal_month": 4},
                *invalid_rows,
            ]
        },
    )
    profile_df = quality_profile(spark, data_dir).where("raw_rows > 0")
    assert collect_rows(profile_df) == [(DISRUPTIONS.name, 8, 2, 2, 1, 1, 1, 2)]
