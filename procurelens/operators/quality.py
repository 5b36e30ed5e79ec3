"""Data quality checks against a table's schema: nulls, lengths, check constraints, unique and foreign keys, and dates.

Each type of check provides both a summary and the violating rows. Invalid data is reported but never repaired.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from procurelens.operators.joins import lookup, materialize_for_size_estimate, union_all
from procurelens.schema import DISRUPTIONS, ORDERS, Field, Table
from procurelens.sources.literals import literal_table

ACCEPTED = "accepted"
KEY_SEPARATOR = "|"
_ORPHAN_KEY_COLUMNS = ("dimension", "missing_value")

# Maps each table to its event date column and, by rule name, the date columns that must not precede it.
_DATE_RULES = {
    ORDERS: (
        "order_date",
        {
            "scheduled_before_order": "scheduled_delivery",
            "delivered_before_order": "actual_delivery",
        },
    ),
    DISRUPTIONS: ("start_date", {"end_before_start": "end_date"}),
}
DATED_TABLES = tuple(_DATE_RULES)


def _exceeds_length_sql(field: Field) -> str:
    return f"length({field.name}) > {field.length}" if field.length else "false"


def _explode_rule_violations(
    df: DataFrame, conditions: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return one row per input row and matching SQL violation condition, with the rule's label in `label_col`."""
    labels = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return (
        df.where(" OR ".join(f"({condition})" for condition in conditions.values()))
        .withColumn(label_col, F.explode(F.expr(f"array({labels})")))
        .where(F.col(label_col).isNotNull())
    )


def _format_violations(df: DataFrame, table: Table, *labels: Column | str) -> DataFrame:
    """Project violating rows onto a schema shared by all tables, serializing each full row as JSON."""
    return df.select(
        F.lit(table.name).alias("table_name"),
        *labels,
        F.col(table.id_column).alias("row_id"),
        F.to_json(
            F.expr(f"struct({', '.join(table.columns)})"), {"ignoreNullFields": "false"}
        ).alias("row_json"),
    )


def build_column_report(df: DataFrame, table: Table) -> DataFrame:
    """Count nulls, over-length strings and the resulting violations per column in one pass."""
    structs = ", ".join(
        f"named_struct('column_name', '{field.name}', 'is_required', {field.required}, 'rows_checked', count(*), "
        f"'null_values', count_if({field.name} IS NULL), 'too_long', count_if({_exceeds_length_sql(field)}))"
        for field in table.fields
    )
    return (
        df.selectExpr(f"array({structs}) AS entries")
        .selectExpr(f"'{table.name}' AS table_name", "inline(entries)")
        .selectExpr("*", "too_long + if(is_required, null_values, 0) AS violations")
    )


def column_offenders(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with a missing required value or an over-length string, once per column and rule."""
    conditions = {
        f"{field.name}/missing": f"{field.name} IS NULL"
        for field in table.fields
        if field.required
    }
    conditions |= {
        f"{field.name}/too_long": _exceeds_length_sql(field)
        for field in table.fields
        if field.length
    }
    violations = _explode_rule_violations(df, conditions, "finding")
    label_parts = F.split("finding", "/")
    return _format_violations(
        violations,
        table,
        label_parts[0].alias("column_name"),
        label_parts[1].alias("rule_name"),
    )


def build_rule_report(df: DataFrame, table: Table) -> DataFrame:
    """Count violations per check constraint in one pass. As in SQL, a check that evaluates to null passes."""
    structs = ", ".join(
        f"named_struct('rule_name', '{name}', 'rows_checked', count(*), 'violations', count_if(NOT ({check})))"
        for name, check in table.checks.items()
    )
    return df.selectExpr(f"array({structs}) AS entries").selectExpr(
        f"'{table.name}' AS table_name", "inline(entries)"
    )


def rule_offenders(df: DataFrame, table: Table) -> DataFrame:
    """Return rows that violate a check constraint, once per constraint."""
    conditions = {name: f"NOT ({check})" for name, check in table.checks.items()}
    return _format_violations(
        _explode_rule_violations(df, conditions, "rule_name"), table, "rule_name"
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _explode_unique_keys(df: DataFrame, table: Table) -> DataFrame:
    """Explode each row by unique key, adding `key_name` and string `key_parts`. Keys containing nulls are skipped."""
    structs = ", ".join(
        f"named_struct('key_name', '{KEY_SEPARATOR.join(key)}', "
        f"'key_parts', array({', '.join(f'string({column})' for column in key)}))"
        for key in table.keys
    )
    has_no_nulls = "size(array_compact(key_parts)) = size(key_parts)"
    return df.selectExpr("*", f"inline(array({structs}))").where(has_no_nulls)


def _format_key_value() -> Column:
    """Concatenate `key_parts` for display only, since the result is ambiguous if a part contains the separator."""
    return F.array_join("key_parts", KEY_SEPARATOR).alias("key_value")


def find_duplicate_keys(raw_df: DataFrame, table: Table) -> DataFrame:
    """Find keys that occur in multiple raw rows, flagging a conflict unless those rows are all exact duplicates."""
    return (
        _explode_unique_keys(deduplicate_with_counts(raw_df), table)
        .groupBy(F.lit(table.name).alias("table_name"), "key_name", "key_parts")
        .agg(
            _format_key_value(),
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("distinct_rows"),
        )
        .where("raw_rows > 1")
        .selectExpr("*", "distinct_rows > 1 AS is_conflict")
    )


def conflicting_rows(
    raw_df: DataFrame, table: Table, duplicates: DataFrame
) -> DataFrame:
    """Return the distinct rows involved in the conflicts found by `find_duplicate_keys`, once per key."""
    conflicts = duplicates.where(f"is_conflict AND table_name = '{table.name}'")
    rows = lookup(
        _explode_unique_keys(raw_df, table),
        conflicts,
        ["key_name", "key_parts"],
        "left_semi",
    ).distinct()
    return _format_violations(
        rows.select("*", _format_key_value()), table, "key_name", "key_value"
    )


def _explode_foreign_keys(df: DataFrame, table: Table) -> DataFrame:
    """Explode each row into one row per non-null foreign key."""
    structs = ", ".join(
        f"named_struct('column_name', '{column}', 'dimension', '{parent.name}', 'missing_value', {column})"
        for column, parent in table.references.items()
    )
    return df.selectExpr("*", f"inline(array({structs}))").where(
        "missing_value IS NOT NULL"
    )


def find_orphan_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return foreign key values absent from their `dimension`, as `missing_value`. Only id columns are read."""
    children = [table for table in tables if table.references]
    child_keys = union_all(
        _explode_foreign_keys(tables[table], table).select(*_ORPHAN_KEY_COLUMNS)
        for table in children
    )
    parent_keys = union_all(
        tables[parent].selectExpr(
            f"'{parent.name}' AS dimension", f"{parent.id_column} AS missing_value"
        )
        for parent in dict.fromkeys(
            parent for table in children for parent in table.references.values()
        )
    )
    return child_keys.distinct().join(
        parent_keys.distinct(), list(_ORPHAN_KEY_COLUMNS), "left_anti"
    )


def orphan_rows(raw_df: DataFrame, table: Table, orphan_keys: DataFrame) -> DataFrame:
    """Return the distinct rows that reference a key from `find_orphan_keys`, once per foreign key.

    Only the orphan rows are deduplicated.
    """
    orphans = lookup(
        _explode_foreign_keys(raw_df, table),
        orphan_keys,
        _ORPHAN_KEY_COLUMNS,
        "left_semi",
    ).distinct()
    return _format_violations(orphans, table, "column_name", "missing_value")


def build_orphan_report(orphans: DataFrame) -> DataFrame:
    """Count the result of `orphan_rows` per table, column and missing id."""
    return orphans.groupBy("table_name", "column_name", "missing_value").agg(
        F.count("*").alias("orphan_rows")
    )


def _build_invalid_date_conditions(table: Table) -> dict[str, str]:
    if table not in _DATE_RULES:
        return {}
    date_col, later_date_cols = _DATE_RULES[table]
    conditions = {
        rule: f"{column} < {date_col}" for rule, column in later_date_cols.items()
    }
    return conditions | {
        "wrong_fiscal_period": f"fiscal_year <> year({date_col}) OR fiscal_month <> month({date_col})"
    }


def find_invalid_dates(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with out-of-order dates or a mismatched fiscal period, once per rule.

    `table` must be one of `DATED_TABLES`.
    """
    date_col, _ = _DATE_RULES[table]
    return _explode_rule_violations(
        df, _build_invalid_date_conditions(table), "rule_name"
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.id_column} AS row_id",
        f"{date_col} AS event_date",
        "rule_name",
    )


def _join_with_or(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"


def _build_row_violation_conditions(table: Table) -> dict[str, str]:
    """Build SQL conditions for violations that can be detected from a single row."""
    return {
        "missing": _join_with_or(
            f"{field.name} IS NULL" for field in table.fields if field.required
        ),
        "too_long": _join_with_or(
            _exceeds_length_sql(field) for field in table.fields if field.length
        ),
        "check": _join_with_or(f"NOT ({check})" for check in table.checks.values()),
    }


def profile_table(raw_df: DataFrame, table: Table) -> DataFrame:
    """Compute a one-row data quality summary in a single scan.

    All counts except `raw_rows` and `repeated_rows` are over distinct rows.
    """
    row_conditions = _build_row_violation_conditions(table)
    metric_conditions = {
        "incomplete_rows": row_conditions["missing"],
        "overlong_rows": row_conditions["too_long"],
        "invalid_value_rows": row_conditions["check"],
        "invalid_date_rows": _join_with_or(
            _build_invalid_date_conditions(table).values()
        ),
    }
    counts_by_id = (
        deduplicate_with_counts(raw_df)
        .groupBy(table.id_column)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            ],
        )
    )
    totals = {
        "raw_rows": "copies",
        "repeated_rows": "copies - versions",
        "shared_id_rows": "nullif(versions, 1)",
    }
    totals |= {name: name for name in metric_conditions}
    return counts_by_id.selectExpr(
        f"'{table.name}' AS table_name",
        *[f"coalesce(sum({expr}), 0) AS {name}" for name, expr in totals.items()],
    )


def _flag_keys(keys: DataFrame, key_col: str, flag_col: str) -> DataFrame:
    return keys.toDF(key_col).withColumn(flag_col, F.lit(True))


def with_validation_outcome(
    df: DataFrame, table: Table, accepted_dims: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add each distinct row's `outcome`: the first match of missing, too_long, check, duplicate_key, orphan, accepted.

    All rows with a duplicate key are rejected, since there is no way to tell which is correct. Foreign keys must
    reference rows in `accepted_dims`, so the accepted rows satisfy every declared constraint.

    Duplicate and orphan keys are computed from the key columns alone and are usually small enough to broadcast,
    which avoids shuffling full rows. `df` is scanned several times, so materialize it first.
    """
    duplicate_flags, orphan_checks = [], []
    flagged = df
    for key in table.keys:
        duplicate_flags.append(f"_shared_{key[0]}")
        duplicates = materialize_for_size_estimate(
            df.groupBy(*key)
            .count()
            .where("count > 1")
            .select(F.struct(*key).alias("_key"))
        )
        flagged = lookup(
            flagged.withColumn("_key", F.struct(*key)),
            _flag_keys(duplicates, "_key", duplicate_flags[-1]),
            "_key",
        )
    for column, parent in table.references.items():
        parent_keys = _flag_keys(
            accepted_dims[parent].select(parent.id_column), column, "_known"
        )
        # Spark would push an anti-join below the `distinct`, where it would process every row of a skewed key.
        child_keys = df.select(column).distinct().join(parent_keys, column, "left")
        orphan_keys = materialize_for_size_estimate(
            child_keys.where("_known IS NULL").select(column)
        )
        flagged = lookup(
            flagged, _flag_keys(orphan_keys, column, f"_unknown_{column}"), column
        )
        orphan_checks.append(f"{column} IS NULL OR _unknown_{column}")
    reasons = _build_row_violation_conditions(table) | {
        "duplicate_key": _join_with_or(duplicate_flags),
        "orphan": _join_with_or(orphan_checks),
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'" for outcome, condition in reasons.items()
    )
    return flagged.selectExpr(
        *table.columns, f"CASE {when_clauses} ELSE '{ACCEPTED}' END AS outcome"
    )


def profile_columns(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute the exact `row_count`, `null_values` and `distinct_values` for each table and column.

    Columns of the same data type are unpivoted under a numeric index and counted in one aggregation, which avoids
    casting values to strings.
    """
    fields = [(table, field) for table in tables for field in table.fields]
    exprs_by_type: dict[type, dict[Table, list[str]]] = {}
    for index, (table, field) in enumerate(fields):
        value = (
            f"cast({field.name} AS decimal(18,2))"
            if isinstance(field.data_type, DecimalType)
            else field.name
        )
        exprs_by_type.setdefault(type(field.data_type), {}).setdefault(
            table, []
        ).append(f"{index}, {value}")
    counts = union_all(
        deduplicate_with_counts(
            union_all(
                tables[table].selectExpr(
                    f"stack({len(exprs)}, {', '.join(exprs)}) AS (number, value)"
                )
                for table, exprs in exprs_by_table.items()
            )
        )
        .groupBy("number")
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("sum(if(value IS NULL, copies, 0))").alias("null_values"),
            F.count("value").alias("distinct_values"),
        )
        for exprs_by_table in exprs_by_type.values()
    )
    column_lookup = literal_table(
        counts.sparkSession,
        [
            (index, table.name, field.name)
            for index, (table, field) in enumerate(fields)
        ],
        "number int, table_name string, column_name string",
    )
    return column_lookup.join(counts, "number", "left").fillna(0).drop("number")
