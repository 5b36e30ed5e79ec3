"""Dashboard measures, sliced by supplier, product, plant or order attributes.

Each fact table is aggregated separately to avoid join fan-out. A measure is null where its fact table has no
relationship to the grouping attribute, such as disruption losses by plant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.exact import MONEY_TOTAL_TYPE, zero_if_null
from procurelens.functions.predicates import indicator, is_high_or_critical, is_yes
from procurelens.operators.joins import add_scalar_columns, lookup, union_all
from procurelens.schema import PLANTS, PRODUCTS, SUPPLIERS, Table
from procurelens.sources.star import StarSchema


@dataclass(frozen=True)
class Attribute:
    """A column of a dimension table, or of the scored orders if `dimension` is None."""

    column: str
    dimension: Table | None = None

    @property
    def key(self) -> str:
        """The column that a fact table needs in order to be sliced by this attribute."""
        return self.dimension.id_column if self.dimension else self.column


DASHBOARD_BREAKDOWNS = {
    "category": Attribute("category", SUPPLIERS),
    "country_name": Attribute("country_name", SUPPLIERS),
    "criticality": Attribute("criticality", PRODUCTS),
    "plant_name": Attribute("plant_name", PLANTS),
    "risk_level": Attribute("risk_level"),
}
OVERALL = "all"


@dataclass(frozen=True)
class DashboardView:
    """A dashboard visual, defined by its grouping attributes (`by`) and allowed filter values (`where`)."""

    by: Sequence[Attribute]
    where: Mapping[Attribute, Sequence] = field(default_factory=dict)


_HIGH_CRITICALITY_FILTER = {Attribute("criticality", PRODUCTS): ("High", "Critical")}
DASHBOARD_VIEWS = {
    "suppliers": DashboardView(
        (Attribute("category", SUPPLIERS), Attribute("country_name", SUPPLIERS)),
        {
            Attribute("risk_band", SUPPLIERS): ("Medium", "High"),
            **_HIGH_CRITICALITY_FILTER,
        },
    ),
    "plants": DashboardView(
        (Attribute("plant_name", PLANTS), Attribute("product_category", PRODUCTS)),
        {**_HIGH_CRITICALITY_FILTER, Attribute("fiscal_year"): (2024,)},
    ),
    "trend": DashboardView((Attribute("fiscal_year"), Attribute("risk_level"))),
}

MEASURES = (
    "orders",
    "late_orders",
    "late_rate_pct",
    "score_50_orders",
    "high_critical_orders",
    "order_value_usd",
    "disruption_loss_usd",
    "shortage_lines",
)


@dataclass(frozen=True)
class _FactSpec:
    """A fact table and the row-level expressions that are summed to produce its measures."""

    rows: DataFrame
    terms: Mapping[str, Column]
    is_orders: bool = False

    def relates_to(self, attribute: Attribute) -> bool:
        return (
            attribute.key in self.rows.columns
            if attribute.dimension
            else self.is_orders
        )

    def sums(self) -> list[Column]:
        return [F.sum(expr).alias(name) for name, expr in self.terms.items()]


def _build_fact_specs(star: StarSchema, scored_orders: DataFrame) -> list[_FactSpec]:
    order_measures = {
        "orders": F.lit(1),
        "late_orders": F.col("is_late"),
        "score_50_orders": indicator(F.col("risk_score") >= 50),
        "high_critical_orders": indicator(is_high_or_critical("risk_level")),
        "order_value_usd": F.col("total_value_usd"),
    }
    return [
        _FactSpec(scored_orders, order_measures, is_orders=True),
        _FactSpec(
            star.disruptions, {"disruption_loss_usd": F.col("financial_loss_usd")}
        ),
        _FactSpec(
            star.inventory, {"shortage_lines": indicator(is_yes("is_shortage_risk"))}
        ),
    ]


def _merge_partial_sums(
    partial_sums: DataFrame,
    keys: Sequence[str],
    fact_conditions: Sequence[tuple[_FactSpec, Column]],
) -> DataFrame:
    """Merge the partial sums into one row per key. A fact's measures are null where its condition does not hold."""
    totals = [
        F.when(
            condition,
            zero_if_null(F.sum(name)) if name in partial_sums.columns else None,
        )
        .cast(MONEY_TOTAL_TYPE if name.endswith("_usd") else "long")
        .alias(name)
        for fact, condition in fact_conditions
        for name in fact.terms
    ]
    return (
        partial_sums.groupBy(*keys)
        .agg(*totals)
        .withColumn("late_rate_pct", F.try_divide(100 * F.col("late_orders"), "orders"))
        .select(*keys, *MEASURES)
    )


def compute_sliced_measures(
    star: StarSchema,
    scored_orders: DataFrame,
    breakdowns: Mapping[str, Attribute] = DASHBOARD_BREAKDOWNS,
) -> DataFrame:
    """Compute all measures overall and for each breakdown, with one row per `slicing` and `member`.

    Each fact table is scanned once and aggregated to one row per breakdown and key before any dimension is joined.
    Null attributes and unknown ids are grouped into a single null member.
    """
    facts = _build_fact_specs(star, scored_orders)
    partial_sums, fact_conditions = [], []
    for fact in facts:
        keys = {OVERALL: F.lit(OVERALL)}
        keys |= {
            name: F.col(attribute.key).cast("string")
            for name, attribute in breakdowns.items()
            if fact.relates_to(attribute)
        }
        key_structs = [
            F.struct(F.lit(name).alias("slicing"), key.alias("key"))
            for name, key in keys.items()
        ]
        exploded = fact.rows.select("*", F.inline(F.array(*key_structs)))
        partial_sums.append(exploded.groupBy("slicing", "key").agg(*fact.sums()))
        fact_conditions.append((fact, F.col("slicing").isin(*keys)))

    sums = union_all(partial_sums).withColumn("member", F.col("key"))
    dimension_breakdowns = {
        name: attribute for name, attribute in breakdowns.items() if attribute.dimension
    }
    if dimension_breakdowns:
        members = union_all(
            star[attribute.dimension].select(
                F.lit(name).alias("slicing"),
                F.col(attribute.key).alias("key"),
                F.col(attribute.column).cast("string").alias("value"),
            )
            for name, attribute in dimension_breakdowns.items()
        )
        member = F.when(
            F.col("slicing").isin(*dimension_breakdowns), F.col("value")
        ).otherwise(F.col("key"))
        sums = sums.join(members, ["slicing", "key"], "left").withColumn(
            "member", member
        )
    return _merge_partial_sums(sums, ["slicing", "member"], fact_conditions)


def compute_measures_by(
    star: StarSchema,
    scored_orders: DataFrame,
    by: Mapping[str, Attribute],
    where: Mapping[Attribute, Sequence] | None = None,
) -> DataFrame:
    """Compute all measures for each combination of the attributes in `by`, as for a single dashboard visual.

    `by` maps output column names to attributes. `where` filters the fact rows to those whose attributes have one of
    the given values. Each filter applies only to the fact tables related to its attribute.
    """
    facts = [
        (fact, all(map(fact.relates_to, by.values())))
        for fact in _build_fact_specs(star, scored_orders)
    ]

    def aggregate_fact(fact: _FactSpec) -> DataFrame:
        applicable_filters = [
            item for item in (where or {}).items() if fact.relates_to(item[0])
        ]
        slicers = {
            f"_slicer_{index}": item for index, item in enumerate(applicable_filters)
        }
        attributes = {
            **by,
            **{name: attribute for name, (attribute, _) in slicers.items()},
        }
        sums = fact.rows.groupBy(
            *dict.fromkeys(attribute.key for attribute in attributes.values())
        ).agg(*fact.sums())
        for dimension in dict.fromkeys(
            attribute.dimension for attribute in attributes.values()
        ):
            attribute_cols = {
                name: F.col(attribute.column)
                for name, attribute in attributes.items()
                if attribute.dimension is dimension
            }
            if dimension is None:
                sums = sums.withColumns(attribute_cols)
            else:
                dimension_df = (
                    star[dimension]
                    .withColumns(attribute_cols)
                    .select(*dict.fromkeys([dimension.id_column, *attribute_cols]))
                )
                sums = lookup(sums, dimension_df, dimension.id_column)
        for name, (_, values) in slicers.items():
            sums = sums.where(F.col(name).isin(*values))
        return sums.select(*by, *fact.terms)

    partial_sums = union_all(
        aggregate_fact(fact) for fact, is_related in facts if is_related
    )
    return _merge_partial_sums(
        partial_sums,
        list(by),
        [(fact, F.lit(is_related)) for fact, is_related in facts],
    )


def build_dashboard_views(
    star: StarSchema,
    scored_orders: DataFrame,
    policy: DataFrame,
    views: Mapping[str, DashboardView] = DASHBOARD_VIEWS,
) -> DataFrame:
    """Run `compute_measures_by` per view, casting members to strings and adding the late ratio and alert threshold."""
    member_cols = [
        f"member_{number}"
        for number in range(1, max(len(view.by) for view in views.values()) + 1)
    ]

    def build_view(name: str, view: DashboardView) -> DataFrame:
        by = dict(zip(member_cols, view.by))
        string_cols = {member: F.col(member).cast("string") for member in by}
        return compute_measures_by(star, scored_orders, by, view.where).withColumns(
            {"view_name": F.lit(name), **string_cols}
        )

    late_ratio = F.try_divide("late_orders", "orders").alias("late_ratio")
    views_df = union_all(build_view(*item) for item in views.items()).select(
        "view_name", *member_cols, *MEASURES, late_ratio
    )
    return add_scalar_columns(views_df, policy.select("recommended_threshold"))
