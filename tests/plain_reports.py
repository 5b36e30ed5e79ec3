"""Reference implementations of the reports in plain Python, using exact fractions and none of the library's logic."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cached_property

import pyarrow.parquet as pq

from procurelens import schema

RISK_LEVELS = {
    "Low": (1, 0, 25, "Standard processing", None),
    "Medium": (2, 25, 50, "Monitor weekly", 168),
    "High": (3, 50, 75, "Expedite review (SLA 24h)", 24),
    "Critical": (4, 75, 100, "Escalate + activate backup", 4),
}
SEVERE_LEVELS = "High", "Critical"
SUPPLIER_COLUMNS = "supplier_id supplier_name continent tier risk_band"
ORDER_COLUMNS = "po_id supplier_id product_id plant_id order_date fiscal_year status total_value_usd delay_days defect_rate_pct"


class Row(dict):
    """A row with attribute access to its columns. Missing columns return None."""

    __getattr__ = dict.get

    def pick(self, columns: str) -> tuple:
        return tuple(map(self.get, columns.split()))


class Rows(list):
    def where(self, condition: Callable[[Row], object]) -> Rows:
        return Rows(filter(condition, self))

    def having(self, column: str, *values: object) -> Rows:
        return self.where(
            lambda row: row.get(column) in values and row.get(column) is not None
        )

    def n(self, column: str, *values: object) -> int:
        return len(self.having(column, *values))

    def values(self, column: str) -> list:
        return [row[column] for row in self if row.get(column) is not None]

    def total(self, column: str) -> Decimal | None:
        return sum(self.values(column)) if self.values(column) else None

    def mean(self, column: str) -> Fraction | None:
        return share(self.total(column), len(self.values(column)))

    def by(self, columns: str) -> Iterable[tuple[tuple, Rows]]:
        groups = defaultdict(Rows)
        for row in self:
            groups[row.pick(columns)].append(row)
        return groups.items()

    def join(self, dimension: Rows, key: str, keep_unknown: bool = False) -> Rows:
        lookup = {row[key]: row for row in dimension}
        return Rows(
            Row(lookup.get(row[key], {}) | row)
            for row in self
            if keep_unknown or row[key] in lookup
        )


def share(numerator: object, denominator: object) -> Fraction | None:
    return (
        Fraction(numerator) / Fraction(denominator)
        if denominator and numerator is not None
        else None
    )


def as_float(value: Fraction | None) -> float | None:
    return None if value is None else float(value)


def round_half_away(value: Fraction | None, digits: int) -> float | None:
    return (
        None
        if value is None
        else math.copysign(int(abs(value) * 10**digits + Fraction(1, 2)), value)
        / 10**digits
    )


def round_half_even(value: Fraction | None, digits: int) -> float | None:
    return None if value is None else float(round(Fraction(value), digits))


def to_millions(amount: Decimal | None) -> float | None:
    return round_half_away(share(amount, 10**6), 2)


def is_less(left: object, right: object) -> bool:
    return left is not None and right is not None and left < right


def nulls_last_key(values: Iterable) -> list[tuple]:
    return [(value is None, value) for value in values]


def start_of_week(day: date) -> date:
    return day - timedelta(day.weekday())


def understocked(line: Row) -> bool:
    return is_less(line.current_stock, line.reorder_point)


def overlaps_period(disruption: Row, start: date | None, end: date | None) -> bool:
    dates = disruption.start_date, start, end
    return None not in dates and max(disruption.start_date, start) <= min(
        disruption.end_date or date.max, end
    )


class ReferenceReports:
    """Each public method produces the expected rows for the corresponding report or job."""

    def __init__(self, data_dir: str) -> None:
        self._raw = {
            table: Rows(
                map(Row, pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist())
            )
            for table in (*schema.STAR_TABLES, schema.ORDER_UPDATES)
        }
        self._tables = {
            table: Rows(group[0] for _, group in rows.by(" ".join(table.columns)))
            for table, rows in self._raw.items()
        }
        self._suppliers, self._products, self._plants = (
            self._tables[table] for table in schema.DIMENSIONS
        )
        self._orders = Rows(
            Row(o, is_late=int(o.on_time_delivery == "N"))
            for o in self._tables[schema.ORDERS]
        )
        self._cards, self._events = (
            self._tables[schema.SCORECARDS],
            self._tables[schema.DISRUPTIONS],
        )
        self._stock, self._edges = (
            self._tables[schema.INVENTORY],
            self._tables[schema.NETWORK],
        )
        self._updates = self._tables[schema.ORDER_UPDATES]

    def _probability(self, supplier_id: str | None) -> Fraction:
        avg_otd = self._cards.having("supplier_id", supplier_id).mean("otd_score")
        return Fraction(1, 2) if avg_otd is None else min(max(1 - avg_otd / 100, 0), 1)

    @cached_property
    def _scored(self) -> Rows:
        defect_rates = [order.defect_rate_pct or 0 for order in self._orders]
        scored = Rows()
        for order, defect_rate in zip(self._orders, defect_rates):
            probability = self._probability(order.supplier_id)
            anomaly = round(
                100
                * share(
                    defect_rate - min(defect_rates),
                    max(defect_rates) - min(defect_rates),
                ),
                2,
            )
            risk = round(70 * probability + Fraction(3, 10) * anomaly, 2)
            level = next(
                name for name, (_, _, upper, *_) in RISK_LEVELS.items() if risk <= upper
            )
            scored.append(
                Row(
                    order,
                    chance=probability,
                    anomaly=anomaly,
                    risk=risk,
                    risk_level=level,
                )
            )
        return scored

    def delivery_by_supplier_year(self) -> Iterator[tuple]:
        for key, g in self._orders.join(self._suppliers, "supplier_id").by(
            "supplier_name continent tier fiscal_year"
        ):
            on_time = g.n("on_time_delivery", "Y")
            means = round_half_away(share(100 * on_time, len(g)), 1), round_half_away(
                g.mean("defect_rate_pct"), 2
            )
            yield *key, len(g), on_time, *means, to_millions(
                g.total("total_value_usd")
            ), g.n("status", "Delayed")

    def top_suppliers_by_continent(self) -> Iterator[tuple]:
        groups = self._orders.join(self._suppliers, "supplier_id").by(
            "supplier_name continent tier category"
        )
        totals = {key: g.total("total_value_usd") for key, g in groups}
        for key, spend in totals.items():
            peer_totals = [
                total
                for peer_key, total in totals.items()
                if peer_key[1] == key[1] and total is not None
            ]
            if (
                rank := 1 + sum(spend is None or total > spend for total in peer_totals)
            ) <= 5:
                yield *key, to_millions(spend), rank

    def supplier_review_pack(self) -> Iterator[tuple]:
        for supplier in self._suppliers:
            facts = [
                f.having("supplier_id", supplier.supplier_id)
                for f in (self._orders, self._cards, self._events)
            ]
            for year in {year for fact in facts for year in fact.values("fiscal_year")}:
                orders, scorecards, events = (
                    fact.having("fiscal_year", year) for fact in facts
                )
                yield (
                    *(
                        supplier.supplier_id,
                        year,
                        supplier.supplier_name,
                        supplier.risk_band,
                    ),
                    *(
                        len(orders),
                        orders.n("is_late", 1),
                        orders.total("total_value_usd") or 0,
                    ),
                    *(
                        as_float(orders.mean("defect_rate_pct")),
                        as_float(scorecards.mean("composite_score")),
                    ),
                    *(
                        scorecards.total("incidents_reported") or 0,
                        len(events),
                        events.total("financial_loss_usd") or 0,
                    ),
                )

    def _links(self, supplier_id: str) -> list[Rows]:
        return [
            self._edges.having(f"{endpoint}_supplier_id", supplier_id)
            for endpoint in ("source", "target")
        ]

    def network_bottlenecks(self) -> list[tuple]:
        rows = []
        for supplier in self._suppliers:
            if in_edges := self._links(supplier.supplier_id)[1]:
                flow = to_millions(in_edges.total("annual_flow_usd"))
                rows.append(
                    (
                        *supplier.pick(SUPPLIER_COLUMNS),
                        len(in_edges),
                        in_edges.n("is_critical_path", "Y"),
                        flow,
                    )
                )
        return sorted(rows, key=lambda row: (-row[5], row[0]))[:20]

    def network_hubs(self) -> list[tuple]:
        rows = []
        for supplier in self._suppliers:
            out_edges, in_edges = self._links(supplier.supplier_id)
            flow = to_millions(Rows(out_edges + in_edges).total("annual_flow_usd") or 0)
            rows.append(
                (
                    *supplier.pick(SUPPLIER_COLUMNS),
                    len(out_edges),
                    len(in_edges),
                    len(out_edges + in_edges),
                    flow,
                )
            )
        return sorted(rows, key=lambda row: (-row[7], row[0]))[:15]

    def network_features(self) -> Iterator[tuple]:
        for supplier_id in {
            *self._edges.values("source_supplier_id"),
            *self._edges.values("target_supplier_id"),
        }:
            out_edges, in_edges = self._links(supplier_id)
            yield supplier_id, len(out_edges), len(in_edges), out_edges.n(
                "is_critical_path", "Y"
            )

    def scorecard_features(self) -> Iterator[tuple]:
        for key, g in self._cards.where(lambda row: row.supplier_id is not None).by(
            "supplier_id"
        ):
            means = [
                as_float(g.mean(column))
                for column in schema.SCORECARDS.columns
                if column.endswith("_score")
            ]
            yield *key, *means, g.total("incidents_reported") or 0

    def disruption_features(self) -> Iterator[tuple]:
        for key, g in self._events.where(lambda row: row.supplier_id is not None).by(
            "supplier_id"
        ):
            yield *key, len(g), g.total("financial_loss_usd") or 0, as_float(
                g.mean("duration_days")
            )

    def disruption_losses(self) -> Iterator[tuple]:
        for key, g in self._events.by("disruption_type severity"):
            losses = to_millions(g.total("financial_loss_usd")), round_half_away(
                g.mean("financial_loss_usd"), 0
            )
            flag_counts = g.n("is_resolved", "N"), g.n(
                "alternative_supplier_activated", "Y"
            )
            yield *key, len(g), round_half_away(
                g.mean("duration_days"), 1
            ), *losses, *flag_counts

    def disruption_impact(self) -> list[tuple]:
        rows = []
        for key, g in self._events.by("disruption_type severity"):
            loss = to_millions(g.total("financial_loss_usd"))
            avg_duration = round_half_away(g.mean("duration_days"), 0)
            rows.append((*key, len(g), loss, avg_duration, g.n("is_resolved", "Y")))
        return sorted(
            rows, key=lambda row: nulls_last_key([row[3] and -row[3], *row[:2]])
        )[:20]

    def chronic_suppliers(self) -> Iterator[tuple]:
        for key, g in self._events.join(self._suppliers, "supplier_id").by(
            SUPPLIER_COLUMNS
        ):
            metrics = to_millions(g.total("financial_loss_usd")), round_half_away(
                g.mean("duration_days"), 1
            )
            date_range = [
                agg(g.values("start_date"), default=None) for agg in (min, max)
            ]
            if len(g) >= 3:
                yield *key, len(g), g.n("severity", *SEVERE_LEVELS), *metrics, g.n(
                    "is_resolved", "N"
                ), *date_range

    def disruption_calendar(self) -> Iterator[tuple]:
        types = "Natural Disaster,Port Strike,Geopolitical,Logistics Delay,Raw Material Shortage,Pandemic,Cyber Attack"
        for key, g in self._events.by("fiscal_month"):
            yield *key, *[
                g.n("disruption_type", name) for name in types.split(",")
            ], len(g)

    def loss_by_type(self) -> Iterator[tuple]:
        for key, g in self._events.where(
            lambda row: row.disruption_type is not None
        ).by("disruption_type"):
            loss = Fraction(g.total("financial_loss_usd") or 0)
            yield *key, len(g), round_half_even(loss, 0), round_half_even(
                loss / 10**6, 1
            )

    def severity_crosstab(self) -> Iterator[tuple]:
        valid_events = self._events.where(
            lambda event: None not in event.pick("disruption_type severity")
        )
        for key, g in valid_events.by("disruption_type"):
            yield *key, *[g.n("severity", severity) for severity in RISK_LEVELS]

    def loss_by_supplier_category(self) -> Iterator[tuple]:
        for key, g in self._events.join(self._suppliers, "supplier_id").by(
            "disruption_type severity category"
        ):
            yield *key, len(g), g.total("financial_loss_usd")

    def weekly_monitoring_report(self) -> Iterator[tuple]:
        week = start_of_week(min(self._orders.values("order_date")))
        while week <= max(self._orders.values("order_date")):
            days = [week + timedelta(offset) for offset in range(7)]
            orders = self._orders.having("order_date", *days)
            new_events = self._events.having("start_date", *days)
            late = orders.n("is_late", 1)
            active = sum(
                overlaps_period(event, week, days[-1]) for event in self._events
            )
            spend = orders.total("total_value_usd") or 0
            loss = new_events.total("financial_loss_usd") or 0
            yield week, len(orders), late, as_float(
                share(100 * late, len(orders))
            ), spend, len(new_events), loss, active
            week += timedelta(7)

    def _stock_of(self, order: Row) -> Rows:
        inventory = self._stock.having("plant_id", order.plant_id).having(
            "product_id", order.product_id
        )
        return inventory.having("fiscal_year", order.fiscal_year)

    def order_disruption_exposure(self) -> Iterator[tuple]:
        for order in self._orders:
            events = self._events.having("supplier_id", order.supplier_id)
            overlapping = Rows(
                e
                for e in events
                if overlaps_period(e, order.order_date, order.scheduled_delivery)
            )
            min_days_of_stock = min(
                self._stock_of(order).values("days_of_stock"), default=None
            )
            attributes = order.pick("po_id supplier_id order_date scheduled_delivery")
            yield *attributes, len(overlapping), overlapping.total(
                "financial_loss_usd"
            ) or 0, min_days_of_stock

    def supplier_history_at_order(self) -> Iterator[tuple]:
        for order in self._orders:
            as_of, facts = order.order_date, (self._orders, self._cards, self._events)
            orders, scorecards, events = (
                fact.having("supplier_id", order.supplier_id) for fact in facts
            )
            delivered = Rows(
                o
                for o in orders
                if is_less(o.order_date, as_of) and is_less(o.actual_delivery, as_of)
            )
            prior_scores = Rows(
                row
                for row in scorecards.having("quarter", 1, 2, 3, 4).where(
                    lambda row: row.fiscal_year
                )
                if is_less(
                    date(
                        row.fiscal_year,
                        3 * row.quarter,
                        31 if row.quarter in (1, 4) else 30,
                    ),
                    as_of,
                )
            )
            prior_events = Rows(
                event for event in events if is_less(event.start_date, as_of)
            )
            lead_days = share(
                sum((o.actual_delivery - o.order_date).days for o in delivered),
                len(delivered),
            )
            means = map(
                as_float,
                [
                    delivered.mean("is_late"),
                    lead_days,
                    prior_scores.mean("otd_score"),
                    prior_scores.mean("quality_score"),
                ],
            )
            active = sum(not is_less(event.end_date, as_of) for event in prior_events)
            yield *order.pick("po_id supplier_id order_date is_late"), len(
                delivered
            ), *means, len(prior_events), active

    def inventory_bottlenecks(self) -> list[tuple]:
        columns = "plant_name product_name criticality current_stock reorder_point safety_stock days_of_stock"
        rows = []
        for line in self._stock.join(self._plants, "plant_id").join(
            self._products, "product_id"
        ):
            stock, reorder_point = line.pick("current_stock reorder_point")
            if understocked(line) or line.is_shortage_risk == "Y":
                gap = None if None in (stock, reorder_point) else stock - reorder_point
                rows.append((*line.pick(columns), line.is_shortage_risk, gap))
        return sorted(rows, key=lambda row: nulls_last_key([row[6], *row]))[:25]

    def plant_inventory_health(self) -> Iterator[tuple]:
        for key, g in self._stock.join(self._plants, "plant_id").by(
            "plant_name country_name"
        ):
            counts = len(g), g.n("is_shortage_risk", "Y"), len(g.where(understocked))
            yield *key, *counts, round_half_away(g.mean("days_of_stock"), 1)

    def plant_bottleneck_counts(self) -> Iterator[tuple]:
        for key, g in self._stock.join(self._plants, "plant_id").by("plant_name"):
            yield *key, len(g.where(understocked)), g.n("is_shortage_risk", "Y"), len(g)

    def shortage_by_criticality(self) -> Iterator[tuple]:
        inventory = self._stock.join(self._plants, "plant_id").join(
            self._products, "product_id"
        )
        for key, g in inventory.by("plant_name continent product_category criticality"):
            shortage_count = g.n("is_shortage_risk", "Y")
            stock_stats = round_half_away(g.mean("days_of_stock"), 1), min(
                g.values("days_of_stock"), default=None
            )
            yield *key, shortage_count, len(g), round_half_away(
                share(100 * shortage_count, len(g)), 1
            ), *stock_stats

    def plant_shortage_review(self) -> Iterator[tuple]:
        disrupted_ids = self._events.having("is_resolved", "N").values("supplier_id")
        inventory = self._stock.join(self._plants, "plant_id", True).join(
            self._products, "product_id", True
        )
        inventory = inventory.where(
            lambda line: None not in line.pick("plant_id product_id fiscal_year")
        )
        for (plant, product), snapshots in inventory.by("plant_id product_id"):
            orders = (
                self._orders.having("plant_id", plant)
                .having("product_id", product)
                .having("status", "In Transit")
            )
            inbound = orders.where(lambda order: is_less(0, order.quantity_ordered))
            units = inbound.total("quantity_ordered") or 0
            eta = min(inbound.values("scheduled_delivery"), default=None)
            at_risk_units = (
                inbound.having("supplier_id", *disrupted_ids).total("quantity_ordered")
                or 0
            )
            for line in snapshots.having(
                "fiscal_year", max(snapshots.values("fiscal_year"))
            ).where(understocked):
                shortfall = line.reorder_point - line.current_stock
                attributes = line.pick(
                    "inventory_id plant_id product_id fiscal_year days_of_stock plant_name criticality"
                )
                yield *attributes, shortfall, len(
                    inbound
                ), units, eta, at_risk_units, max(shortfall - units + at_risk_units, 0)

    def delivery_outcomes(self) -> list[tuple]:
        return [
            (0, "On-Time", self._orders.n("is_late", 0)),
            (1, "Late", self._orders.n("is_late", 1)),
        ]

    def late_by_category(self) -> Iterator[tuple]:
        for key, g in self._orders.join(self._suppliers, "supplier_id").by("category"):
            late_metrics = g.n("is_late", 1), round_half_even(
                100 * g.mean("is_late"), 1
            )
            if key != (None,):
                yield *key, len(g), *late_metrics, g.total("total_value_usd") or 0

    def late_by_year(self) -> Iterator[tuple]:
        for key, g in self._orders.where(
            lambda order: order.fiscal_year is not None
        ).by("fiscal_year"):
            yield *key, len(g), g.n("is_late", 1), g.n("is_late", 0), round_half_even(
                100 * g.mean("is_late"), 1
            )

    def risk_band_distribution(self) -> list[tuple]:
        return [
            (band, self._suppliers.n("risk_band", band))
            for band in ("Low", "Medium", "High")
        ]

    def feature_correlations(self) -> Iterator[tuple]:
        profiles = Rows()
        for supplier in self._suppliers:
            scorecards, events = (
                fact.having("supplier_id", supplier.supplier_id)
                for fact in (self._cards, self._events)
            )
            features = {
                name: scorecards.mean(f"{name}_score")
                for name in ("otd", "quality", "composite")
            }
            features |= {
                "incidents": scorecards.total("incidents_reported") or 0,
                "n_disruptions": len(events),
            }
            profiles.append(
                Row(
                    supplier,
                    **features,
                    disruption_loss=events.total("financial_loss_usd") or 0,
                )
            )
        orders = self._orders.join(profiles, "supplier_id", keep_unknown=True)
        median_lead_time = statistics.median(orders.values("lead_time_days"))
        orders = [
            (
                Row(order, lead_time_days=median_lead_time)
                if order.lead_time_days is None
                else order
            )
            for order in orders
        ]
        columns = [
            *features,
            *"delay_days defect_rate_pct total_value_usd is_late disruption_loss lead_time_days".split(),
        ]
        for a in columns:
            for b in columns:
                pairs = [
                    tuple(map(float, pair))
                    for order in orders
                    if None not in (pair := order.pick(f"{a} {b}"))
                ]
                yield a, b, len(pairs), statistics.correlation(*zip(*pairs))

    def roc_points(self) -> Iterator[tuple]:
        for score in ("defect_rate_pct", "total_value_usd"):
            on_time, late = (
                self._orders.having("is_late", label).values(score) for label in (0, 1)
            )
            for threshold in {*on_time, *late}:
                tp, fp = (
                    sum(value >= threshold for value in values)
                    for values in (late, on_time)
                )
                yield score, threshold, tp, fp, tp / len(late), fp / len(on_time)

    def precision_recall_points(self) -> list[tuple]:
        return [
            (score, threshold, tp + fp, tp / (tp + fp), recall)
            for score, threshold, tp, fp, recall, _ in self.roc_points()
        ]

    def late_class_report(self) -> Iterator[tuple]:
        orders = self._orders.join(self._suppliers, "supplier_id", keep_unknown=True)
        outcomes = [(order.is_late, order.risk_band == "High") for order in orders]
        confusion = [
            [outcomes.count((actual, predicted)) for predicted in (0, 1)]
            for actual in (0, 1)
        ]
        metrics = []
        for label in (0, 1):
            tp, actual, predicted = (
                confusion[label][label],
                sum(confusion[label]),
                confusion[0][label] + confusion[1][label],
            )
            metrics.append(
                [
                    share(tp, predicted) or 0,
                    share(tp, actual) or 0,
                    share(2 * tp, actual + predicted) or 0,
                ]
            )
        totals = [a + b for a, b in zip(*confusion)]
        accuracy = round_half_even(
            share(confusion[0][0] + confusion[1][1], len(orders)), 4
        )
        for name, counts, weights in [
            ("on_time", confusion[0], (1, 0)),
            ("late", confusion[1], (0, 1)),
            ("macro_avg", totals, (1, 1)),
            ("weighted_avg", totals, [sum(row) for row in confusion]),
        ]:
            means = [
                round_half_even(share(weights[0] * a + weights[1] * b, sum(weights)), 4)
                for a, b in zip(*metrics)
            ]
            yield name, sum(counts), *counts, *means, accuracy

    def invalid_date_report(self) -> Iterator[tuple]:
        order_rules = {
            "scheduled_before_order": "scheduled_delivery",
            "delivered_before_order": "actual_delivery",
        }
        for table, column, rules in [
            (schema.ORDERS, "order_date", order_rules),
            (schema.DISRUPTIONS, "start_date", {"end_before_start": "end_date"}),
        ]:
            for row in self._tables[table]:
                day = row[column]
                violations = [
                    name
                    for name, end_column in rules.items()
                    if is_less(row[end_column], day)
                ]
                if day and (
                    row.fiscal_year not in (None, day.year)
                    or row.fiscal_month not in (None, day.month)
                ):
                    violations.append("wrong_fiscal_period")
                yield from (
                    (table.name, row[table.id_column], day, name) for name in violations
                )

    def top_risk_orders(self) -> list[tuple]:
        rows = [
            (
                *o.pick(ORDER_COLUMNS),
                *map(float, o.pick("chance anomaly risk")),
                o.risk_level,
            )
            + (int(o.chance >= 0.5), o.is_late)
            for o in self._scored
        ]
        return sorted(rows, key=lambda row: nulls_last_key([-row[12], *row]))[:500]

    def risk_level_distribution(self) -> list[tuple]:
        return [
            (name, *level, self._scored.n("risk_level", name))
            for name, level in RISK_LEVELS.items()
        ]

    def portfolio_metrics(self) -> Iterator[tuple]:
        orders, events = self._scored, self._events
        late_metrics = orders.n("is_late", 1), round_half_even(
            100 * orders.mean("is_late"), 2
        )
        risk_counts = orders.n("risk_level", *SEVERE_LEVELS), orders.n(
            "risk_level", "Critical"
        )
        yield len(orders), *late_metrics, *risk_counts, len(self._suppliers), len(
            events
        ), events.total("financial_loss_usd")

    def kpi_measures(self) -> list[tuple]:
        orders, late_orders, late_rate, high_risk_orders, _, suppliers, events, loss = (
            next(self.portfolio_metrics())
        )
        on_time, late = (
            self._scored.having("is_late", label).values("chance") for label in (0, 1)
        )
        roc_auc = share(
            sum((a > b) + (a >= b) for a in late for b in on_time),
            2 * len(late) * len(on_time),
        )
        thresholds = [Fraction(pct, 100) for pct in range(5, 96)]
        best_threshold = min(
            thresholds,
            key=lambda t: 12_000 * sum(p < t for p in late)
            + 600 * sum(p >= t for p in on_time),
        )
        kpis = {
            "Total Purchase Orders": orders,
            "Late Deliveries": late_orders,
            "Late Rate %": late_rate,
            "Suppliers Monitored": suppliers,
            "Disruption Events": events,
            "Total Disruption Loss USD": loss,
            "High+Critical Risk POs": high_risk_orders,
            "Model ROC AUC": round_half_even(roc_auc, 4),
            "Recommended Threshold": best_threshold,
        }
        return [(name, float(value)) for name, value in kpis.items()]

    def supplier_dimension(self) -> Iterator[tuple]:
        for supplier in self._suppliers:
            orders = self._scored.having("supplier_id", supplier.supplier_id)
            late_rate = round_half_even(
                share(100 * orders.n("is_late", 1), len(orders)), 0
            )
            yield *supplier.values(), round_half_even(orders.mean("risk"), 2), late_rate

    def sliced_measures(self) -> Iterator[tuple]:
        def join_product_and_plant(rows: Rows) -> Rows:
            plant_names = Rows(
                Row(plant_id=plant.plant_id, plant_name=plant.plant_name)
                for plant in self._plants
            )
            return rows.join(self._products, "product_id", True).join(
                plant_names, "plant_id", True
            )

        orders = join_product_and_plant(
            self._scored.join(self._suppliers, "supplier_id", True)
        )
        events = self._events.join(self._suppliers, "supplier_id", True)
        stock = join_product_and_plant(self._stock)
        for dimension in (
            "all",
            "category",
            "country_name",
            "criticality",
            "plant_name",
            "risk_level",
        ):
            has_events = dimension in ("all", "category", "country_name")
            has_stock = dimension in ("all", "criticality", "plant_name")
            facts = (events if has_events else []) + (stock if has_stock else [])
            for (member,), g in Rows(Row(row, all="all") for row in orders + facts).by(
                dimension
            ):
                count = len(g.values("is_late"))
                late = g.n("is_late", 1)
                yield (
                    *(
                        dimension,
                        member,
                        count,
                        late,
                        as_float(share(100 * late, count)),
                    ),
                    *(
                        sum(risk >= 50 for risk in g.values("risk")),
                        g.n("risk_level", *SEVERE_LEVELS),
                    ),
                    g.total("total_value_usd") or 0,
                    g.total("financial_loss_usd") or 0 if has_events else None,
                    g.n("is_shortage_risk", "Y") if has_stock else None,
                )

    def escalation_queue(self) -> Iterator[tuple]:
        high_risk = self._scored.having("risk_level", *SEVERE_LEVELS)
        for order in high_risk.join(self._suppliers, "supplier_id", True).join(
            self._products, "product_id", True
        ):
            yield (
                *order.pick(
                    "po_id supplier_id product_id plant_id status total_value_usd"
                ),
                *(
                    float(order.risk),
                    order.risk_level,
                    *RISK_LEVELS[order.risk_level][3:],
                ),
                *order.pick("supplier_name is_sole_source criticality"),
                any(map(understocked, self._stock_of(order))),
            )

    def date_dimension(self) -> Iterator[tuple]:
        start, end = (
            agg(self._orders.values("order_date")).toordinal() for agg in (min, max)
        )
        for day in map(date.fromordinal, range(start, end + 1)):
            yield day, day.year, (
                day.month + 2
            ) // 3, day.month, day.isocalendar().week, day.isocalendar().year

    def disruption_type_dimension(self) -> list[tuple]:
        types = self._events.values("disruption_type")
        return [
            (key, name, types.count(name))
            for key, name in enumerate(sorted(set(types)), start=1)
        ]

    def publish_bi_dataset(self) -> Iterator[tuple]:
        metrics_by_supplier = {row[0]: row[-2:] for row in self.supplier_dimension()}
        for key, order in enumerate(
            sorted(
                self._scored, key=lambda row: nulls_last_key(row.pick(ORDER_COLUMNS))
            ),
            start=1,
        ):
            risk_fields = (
                float(order.risk),
                order.risk_level,
                RISK_LEVELS[order.risk_level][-1],
            )
            supplier_metrics = metrics_by_supplier.get(order.supplier_id, (None, None))
            yield key, *order.pick(
                "po_id supplier_id total_value_usd"
            ), *risk_fields, *supplier_metrics

    def stream_order_state(self) -> Iterator[tuple]:
        for _, versions in self._updates.by("po_id"):
            latest = max(
                versions, key=lambda version: version.pick("extracted_at update_id")
            )
            yield *latest.pick(" ".join(schema.ORDERS.columns)), latest.update_id, len(
                versions
            )

    def merge_order_updates(self) -> Iterator[tuple]:
        updated_ids = self._updates.values("po_id")
        existing_ids = self._orders.values("po_id")
        yield from (
            (*row.values(), None, "kept")
            for row in self._tables[schema.ORDERS]
            if row.po_id not in updated_ids
        )
        yield from (
            (*row[:-1], "updated" if row[0] in existing_ids else "inserted")
            for row in self.stream_order_state()
        )

    def stream_supplier_late_rates(self) -> Iterator[tuple]:
        orders = self._orders.where(
            lambda order: None not in order.pick("supplier_id order_date")
        )
        for key, g in Rows(
            Row(o, month=o.order_date.replace(day=1)) for o in orders
        ).by("supplier_id month"):
            yield *key, len(g), g.n("is_late", 1), float(
                100 * g.mean("is_late")
            ), g.total("total_value_usd") or 0

    def stream_disruption_losses(self) -> Iterator[tuple]:
        events = self._events.where(lambda event: event.start_date).join(
            self._suppliers, "supplier_id", True
        )
        for key, g in Rows(Row(e, week=start_of_week(e.start_date)) for e in events).by(
            "week disruption_type continent"
        ):
            yield *key, len(g), g.n("severity", *SEVERE_LEVELS), g.total(
                "financial_loss_usd"
            ) or 0

    def stream_intervention_alerts(self) -> Iterator[tuple]:
        for update in self._updates.having("status", "In Transit"):
            if (probability := self._probability(update.supplier_id)) >= Fraction(
                23, 100
            ):
                yield *update.pick(
                    "update_id po_id supplier_id scheduled_delivery total_value_usd"
                ), float(probability)
