"""The procurement star schema: column types and table constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed values for categorical columns.
FLAG_VALUES = ("Y", "N")
TIERS = ("Tier 1", "Tier 2", "Tier 3")
RISK_BANDS = ("Low", "Medium", "High")
SEVERITY_LEVELS = ("Low", "Medium", "High", "Critical")
ORDER_STATUSES = ("Delivered", "Delayed", "Cancelled", "In Transit", "Partial")

TEXT = StringType()
INT = IntegerType()
DATE = DateType()
MONEY = DecimalType(18, 2)
PRICE = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. `default` applies if the input lacks the column; `references` is its foreign key target."""

    name: str
    data_type: DataType
    length: int | None = None
    required: bool = True
    default: str | int | None = None
    references: Table | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key; `checks` maps constraint names to SQL predicates."""

    name: str
    fields: Sequence[Field]
    checks: Mapping[str, str] = field(default_factory=dict)
    natural_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """The unique keys: the primary key and, if defined, the natural key."""
        return [key for key in ((self.id_column,), self.natural_key) if key]

    @property
    def references(self) -> dict[str, Table]:
        return {
            column.name: column.references
            for column in self.fields
            if column.references
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.data_type) for column in self.fields]
        )


def _one_of(column: str, values: Sequence[str]) -> dict[str, str]:
    return {column: f"{column} IN ({', '.join(repr(value) for value in values)})"}


SUPPLIERS = Table(
    "dim_suppliers",
    [
        Field("supplier_id", TEXT, 10),
        Field("supplier_name", TEXT, 120),
        Field("country_code", TEXT, 2),
        Field("country_name", TEXT, 60),
        Field("continent", TEXT, 20),
        Field("category", TEXT, 40),
        Field("tier", TEXT, 10),
        Field("established_year", INT),
        Field("annual_capacity_usd", MONEY),
        Field("lead_time_days", INT),
        Field("min_order_qty", INT),
        Field("risk_band", TEXT, 10),
        Field("is_sole_source", TEXT, 1, default="N"),
        Field("certifications", TEXT, 60, required=False),
    ],
    checks=_one_of("tier", TIERS)
    | _one_of("risk_band", RISK_BANDS)
    | _one_of("is_sole_source", FLAG_VALUES),
)

PRODUCTS = Table(
    "dim_products",
    [
        Field("product_id", TEXT, 10),
        Field("product_name", TEXT, 100),
        Field("product_category", TEXT, 60),
        Field("criticality", TEXT, 10),
        Field("bom_components", INT),
        Field("unit_cost_usd", PRICE),
    ],
    checks=_one_of("criticality", SEVERITY_LEVELS),
)

PLANTS = Table(
    "dim_plants",
    [
        Field("plant_id", TEXT, 10),
        Field("plant_name", TEXT, 80),
        Field("country_code", TEXT, 2),
        Field("country_name", TEXT, 60),
        Field("continent", TEXT, 20),
        Field("headcount", INT),
        Field("annual_output_usd", MONEY),
    ],
)

ORDERS = Table(
    "fact_purchase_orders",
    [
        Field("po_id", TEXT, 12),
        Field("supplier_id", TEXT, 10, references=SUPPLIERS),
        Field("product_id", TEXT, 10, references=PRODUCTS),
        Field("plant_id", TEXT, 10, references=PLANTS),
        Field("order_date", DATE),
        Field("fiscal_year", INT),
        Field("fiscal_month", INT),
        Field("scheduled_delivery", DATE),
        Field("actual_delivery", DATE, required=False),
        Field("delay_days", INT, default=0),
        Field("quantity_ordered", INT),
        Field("unit_price_usd", PRICE),
        Field("total_value_usd", MONEY),
        Field("status", TEXT, 20),
        Field("defect_rate_pct", PERCENT, default=0),
        Field("on_time_delivery", TEXT, 1, default="Y"),
    ],
    checks=_one_of("status", ORDER_STATUSES)
    | _one_of("on_time_delivery", FLAG_VALUES)
    | {"defect_rate_pct": "defect_rate_pct BETWEEN 0 AND 100"},
)

SCORECARDS = Table(
    "fact_supplier_scorecard",
    [
        Field("score_id", TEXT, 12),
        Field("supplier_id", TEXT, 10, references=SUPPLIERS),
        Field("fiscal_year", INT),
        Field("quarter", INT),
        Field("otd_score", PERCENT),
        Field("quality_score", PERCENT),
        Field("cost_score", PERCENT),
        Field("responsiveness_score", PERCENT),
        Field("sustainability_score", PERCENT),
        Field("composite_score", PERCENT),
        Field("incidents_reported", INT, default=0),
    ],
    checks={
        "quarter": "quarter BETWEEN 1 AND 4",
        "scores": "otd_score BETWEEN 0 AND 100 AND quality_score BETWEEN 0 AND 100",
    },
    natural_key=("supplier_id", "fiscal_year", "quarter"),
)

DISRUPTIONS = Table(
    "fact_disruptions",
    [
        Field("disruption_id", TEXT, 10),
        Field("supplier_id", TEXT, 10, references=SUPPLIERS),
        Field("disruption_type", TEXT, 40),
        Field("severity", TEXT, 10),
        Field("start_date", DATE),
        Field("end_date", DATE, required=False),
        Field("duration_days", INT),
        Field("fiscal_year", INT),
        Field("fiscal_month", INT),
        Field("financial_loss_usd", MONEY, default=0),
        Field("is_resolved", TEXT, 1, default="N"),
        Field("alternative_supplier_activated", TEXT, 1, default="N"),
    ],
    checks=_one_of("severity", SEVERITY_LEVELS)
    | _one_of("is_resolved", FLAG_VALUES)
    | _one_of("alternative_supplier_activated", FLAG_VALUES),
)

INVENTORY = Table(
    "fact_inventory_buffer",
    [
        Field("inventory_id", TEXT, 10),
        Field("plant_id", TEXT, 10, references=PLANTS),
        Field("product_id", TEXT, 10, references=PRODUCTS),
        Field("current_stock", INT, default=0),
        Field("reorder_point", INT),
        Field("safety_stock", INT),
        Field("days_of_stock", DecimalType(6, 1)),
        Field("is_shortage_risk", TEXT, 1, default="N"),
        Field("fiscal_year", INT),
    ],
    checks=_one_of("is_shortage_risk", FLAG_VALUES)
    | {"current_stock": "current_stock >= 0", "days_of_stock": "days_of_stock >= 0"},
    natural_key=("plant_id", "product_id", "fiscal_year"),
)

NETWORK = Table(
    "fact_supplier_network",
    [
        Field("edge_id", TEXT, 10),
        Field("source_supplier_id", TEXT, 10, references=SUPPLIERS),
        Field("target_supplier_id", TEXT, 10, references=SUPPLIERS),
        Field("dependency_type", TEXT, 30),
        Field("annual_flow_usd", MONEY),
        Field("is_critical_path", TEXT, 1, default="N"),
    ],
    checks={"no_self_loop": "source_supplier_id <> target_supplier_id"}
    | _one_of("is_critical_path", FLAG_VALUES),
)

DIMENSIONS = (SUPPLIERS, PRODUCTS, PLANTS)
FACTS = (ORDERS, SCORECARDS, DISRUPTIONS, INVENTORY, NETWORK)
STAR_TABLES = DIMENSIONS + FACTS

ORDER_UPDATES = Table(
    "order_updates",
    [
        Field("update_id", LongType()),
        Field("extracted_at", TimestampNTZType()),
        *ORDERS.fields,
    ],
)

UPLOAD_LINES = Table(
    "order_upload_lines",
    [
        Field("line_id", LongType()),
        Field("file_name", TEXT),
        Field("line_no", INT),
        Field("line_text", TEXT),
    ],
)
