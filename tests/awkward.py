"""Small, randomly generated tables that cover the edge cases the source data may contain.

Values come from short lists, so ties, duplicate names and exact halves are common. Any column but the ID may be
null, rows and IDs are duplicated, some foreign keys are orphaned, and the data is skewed: one supplier, product and
plant account for over a third of the rows.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from procurelens import schema
from procurelens.schema import Table

# The last two sort one way by code point and the other way in UTF-16.
NAMES = [
    "Acme",
    "acme",
    " Acme ",
    "",
    "NA",
    "None",
    'Nuts, "Bolts" \\',
    "Two\nlines",
    "Café",
    "Ａ",
    "\U0001f529",
]
FLAGS = ["Y", "Y", "N", "N", "y", "Yes", ""]
GRADES = [*schema.SEVERITY_LEVELS, "Critical", "high", " High"]
DAYS = [
    date(2023, 12, 18) + timedelta(days=offset)
    for offset in (0, 1, 6, 7, 13, 14, 15, 20, 50, 51, 72)
]
YEARS = [2023, 2024, 2024]
SCORES = [-1, 0, 25, 50, 59.99, 60, 70, 75, 75.01, 77, 80, 90, 100]
AMOUNTS = [0, -5000, 0.5, 1.5, 5000, 15000, 50000, 125000, 250000, 1234567.89]
CONTINENTS = ["Asia", "Europe", "europe"]


def _make_ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(1, count + 1)]


def _make_foreign_keys(ids: Sequence[str]) -> list[str]:
    return [
        *ids[:-1],
        *[ids[0]] * (2 * len(ids) // 3 + 2),
        ids[1].lower(),
        "",
        "UNKNOWN",
    ]


def make_edge_case_tables(seed: int, scale: float = 1.0) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    suppliers = _make_ids("SUP", 24)
    products = _make_ids("PRD", 8)
    plants = _make_ids("PLT", 5)

    def random_row(choices: Mapping[str, Sequence]) -> dict:
        return {
            name: None if rng.random() < 0.08 else rng.choice(values)
            for name, values in choices.items()
        }

    def make_rows(table: Table, ids: Sequence, **choices: Sequence) -> list[dict]:
        rows = [{**random_row(choices), table.id_column: row_id} for row_id in ids]
        with_duplicates = (
            rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 3)
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    def make_fact_ids(prefix: str, count: int) -> list[str]:
        count = max(1, round(count * scale))
        return rng.choices(_make_ids(prefix, 4 * count), k=count)

    order_columns = {
        "supplier_id": _make_foreign_keys(suppliers),
        "product_id": _make_foreign_keys(products),
        "plant_id": _make_foreign_keys(plants),
        "order_date": DAYS,
        "fiscal_year": YEARS,
        "fiscal_month": [12, 1, 2],
        "scheduled_delivery": [*DAYS, date(9999, 12, 31)],
        "actual_delivery": DAYS,
        "delay_days": [-2, 0, 0, 1, 2, 3, 3, 5, 40],
        "quantity_ordered": [-1, 0, 1, 10, 2**31 - 1],
        "unit_price_usd": [0, 1.25, 99.99],
        "total_value_usd": AMOUNTS,
        "status": [
            *schema.ORDER_STATUSES,
            "Delayed",
            "Delivered",
            "Delivered ",
            "",
            "Returned after inspection",
        ],
        "defect_rate_pct": [-1, 0, 0.01, 0.02, 0.05, 1, 2.5, 100, 199],
        "on_time_delivery": FLAGS,
    }
    timestamps = [
        datetime(2025, 1, 6, 2),
        datetime(2025, 1, 6, 2, 0, 0, 1),
        datetime(2025, 3, 30, 2, 30),
    ]
    updates = make_rows(
        schema.ORDER_UPDATES, range(1, max(2, round(150 * scale))), **order_columns
    )
    versions = {
        row["update_id"]: {
            "po_id": rng.choice(_make_foreign_keys(_make_ids("PO", 60))),
            "extracted_at": rng.choice(timestamps),
        }
        for row in updates
    }
    score_columns = {
        name: [*SCORES, 999] if name == "cost_score" else SCORES
        for name in schema.SCORECARDS.columns[4:10]
    }
    return {
        schema.SUPPLIERS: make_rows(
            schema.SUPPLIERS,
            suppliers,
            supplier_name=NAMES,
            country_code=["NA", "DE", "\U0001f529\U0001f529", "DEU"],
            country_name=["Namibia", "Germany", "all"],
            continent=CONTINENTS,
            category=NAMES[-4:] + [""],
            tier=[*schema.TIERS, *schema.TIERS, "Tier ٣", "T12"],
            established_year=[1950, 2030],
            annual_capacity_usd=AMOUNTS,
            lead_time_days=[0, 7, 10, 45],
            min_order_qty=[1, 100],
            risk_band=[*schema.RISK_BANDS, *schema.RISK_BANDS, "high"],
            is_sole_source=["Y", "Y", *FLAGS],
            certifications=["ISO 9001"],
        ),
        schema.PRODUCTS: make_rows(
            schema.PRODUCTS,
            products,
            product_name=NAMES,
            product_category=["Bolts", "Nuts"],
            criticality=GRADES,
            bom_components=[1, 12],
            unit_cost_usd=[0.01, 80],
        ),
        schema.PLANTS: make_rows(
            schema.PLANTS,
            plants,
            plant_name=NAMES[3:8],
            country_code=["NA", "DE"],
            country_name=["Namibia", "Germany"],
            continent=CONTINENTS,
            headcount=[10],
            annual_output_usd=AMOUNTS,
        ),
        schema.ORDERS: make_rows(
            schema.ORDERS, make_fact_ids("PO", 600), **order_columns
        ),
        schema.SCORECARDS: make_rows(
            schema.SCORECARDS,
            make_fact_ids("SC", 120),
            supplier_id=_make_foreign_keys(suppliers),
            fiscal_year=YEARS,
            quarter=range(6),
            incidents_reported=[0, 1, 2**31 - 1],
            **score_columns,
        ),
        schema.DISRUPTIONS: make_rows(
            schema.DISRUPTIONS,
            make_fact_ids("DIS", 90),
            supplier_id=_make_foreign_keys(suppliers),
            disruption_type=["Pandemic", "Port Strike", "port strike", *NAMES[-3:], ""],
            severity=GRADES,
            start_date=[*DAYS, date(2021, 1, 1)],
            end_date=[*DAYS, None, date(9999, 12, 31)],
            duration_days=[0, 1, 2, 30],
            fiscal_year=YEARS,
            fiscal_month=[0, 1, 12, 13],
            financial_loss_usd=AMOUNTS,
            is_resolved=FLAGS,
            alternative_supplier_activated=FLAGS,
        ),
        schema.INVENTORY: make_rows(
            schema.INVENTORY,
            make_fact_ids("INV", 120),
            plant_id=_make_foreign_keys(plants),
            product_id=_make_foreign_keys(products),
            current_stock=[-(2**31), 0, 5, 10, 20],
            reorder_point=[5, 10],
            safety_stock=[0, 5],
            days_of_stock=[-0.3, 0, 0.1, 0.2, 0.7, 1, 1.1, 2.7],
            is_shortage_risk=FLAGS,
            fiscal_year=YEARS,
        ),
        schema.NETWORK: make_rows(
            schema.NETWORK,
            make_fact_ids("E", 45),
            source_supplier_id=[*suppliers, *_make_foreign_keys(suppliers)],
            target_supplier_id=[*suppliers, *_make_foreign_keys(suppliers)],
            dependency_type=["Material", "Logistics"],
            annual_flow_usd=AMOUNTS,
            is_critical_path=FLAGS,
        ),
        schema.ORDER_UPDATES: [row | versions[row["update_id"]] for row in updates],
    }
