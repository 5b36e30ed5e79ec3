"""Data quality audits of the star schema's declared rules. Each returns a summary and writes the invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators import quality
from procurelens.operators.joins import union_all
from procurelens.schema import FACTS, STAR_TABLES
from procurelens.sources import files
from procurelens.sources.scratch import materialize, new_scratch_path
from procurelens.sources.star import read_checked_star


def column_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls and max-length violations per column; write invalid rows to `column_offenders`."""
    raw = read_checked_star(spark, data_dir)
    invalid_df = union_all(
        quality.column_offenders(raw[table].distinct(), table) for table in STAR_TABLES
    )
    files.publish_parquet(
        invalid_df, output_dir or new_scratch_path(spark, "audit"), "column_offenders"
    )
    return union_all(
        quality.build_column_report(raw[table].distinct(), table)
        for table in STAR_TABLES
    )


def domain_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations of each value, range and self-loop check; write invalid rows to `rule_offenders`."""
    raw = read_checked_star(spark, data_dir)
    tables_with_checks = [table for table in STAR_TABLES if table.checks]
    invalid_df = union_all(
        quality.rule_offenders(raw[table].distinct(), table)
        for table in tables_with_checks
    )
    files.publish_parquet(
        invalid_df, output_dir or new_scratch_path(spark, "audit"), "rule_offenders"
    )
    return union_all(
        quality.build_rule_report(raw[table].distinct(), table)
        for table in tables_with_checks
    )


def duplicate_key_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify duplicate keys as exact duplicates or conflicts; write conflicts to `conflicting_rows`."""
    raw = read_checked_star(spark, data_dir)
    duplicates = materialize(
        union_all(
            quality.find_duplicate_keys(raw[table], table) for table in STAR_TABLES
        )
    )
    conflicts = union_all(
        quality.conflicting_rows(raw[table], table, duplicates) for table in STAR_TABLES
    )
    files.publish_parquet(
        conflicts, output_dir or new_scratch_path(spark, "audit"), "conflicting_rows"
    )
    return duplicates.drop("key_parts")


def orphan_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count fact rows per unmatched supplier, product or plant foreign key; write the rows to `orphan_rows`."""
    raw = read_checked_star(spark, data_dir)
    orphan_keys = materialize(
        quality.find_orphan_keys({table: raw[table] for table in STAR_TABLES})
    )
    orphans = union_all(
        quality.orphan_rows(raw[table], table, orphan_keys) for table in FACTS
    )
    published_df = files.publish_parquet(
        orphans, output_dir or new_scratch_path(spark, "audit"), "orphan_rows"
    )
    return quality.build_orphan_report(published_df)
