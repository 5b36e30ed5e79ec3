"""Run named SQL queries on the star schema and export their results and SQL text."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from procurelens.jobs.publishing import BI_FOLDER
from procurelens.operators import inventory, reporting
from procurelens.session import run_concurrently
from procurelens.sources import files
from procurelens.sources.catalog import register_published, register_views
from procurelens.sources.scratch import new_scratch_path
from procurelens.sources.star import read_star

SQL_FOLDER = "sql"
QUERY_TEXTS = "queries"
INVENTORY_KPIS = "inventory_kpis"

# Maps each standard analysis (stored as Spark SQL in `analysis/`) to its primary metric.
STANDARD_ANALYSES = {
    "supplier_late_ranking": "late_pct",
    "risk_band_overview": "total_loss_musd",
    "inventory_bottlenecks": "days_of_stock",
    "disruption_impact": "loss_musd",
    "plant_inventory_health": "below_reorder",
}
EXPORTED_DATASETS = tuple(
    files.join_path(SQL_FOLDER, name)
    for name in (*STANDARD_ANALYSES, QUERY_TEXTS, INVENTORY_KPIS)
)


def read_analysis_sql(name: str) -> str:
    """Read the Spark SQL for the named analysis from `analysis/`."""
    return (resources.files(__package__) / "analysis" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def load_standard_queries() -> dict[str, str]:
    """Return the SQL text of each standard analysis, keyed by name."""
    return {name: read_analysis_sql(name) for name in STANDARD_ANALYSES}


def query_published(spark: SparkSession, output_dir: str, statement: str) -> DataFrame:
    """Run SQL on the reporting tables published under `output_dir`, using only their files."""
    register_published(spark, files.join_path(output_dir, BI_FOLDER))
    return spark.sql(statement)


def export_queries(
    spark: SparkSession, queries: Mapping[str, str], export_dir: str
) -> dict[str, DataFrame]:
    """Export each query's result as CSV under its name, write all queries to one script, and return the results."""
    script = "\n\n".join(f"-- {name}\n{sql.strip()};" for name, sql in queries.items())
    files.write_text(spark, script, export_dir, QUERY_TEXTS)
    export_tasks = [
        partial(files.publish_csv, spark.sql(sql), export_dir, name)
        for name, sql in queries.items()
    ]
    return dict(zip(queries, run_concurrently(spark, *export_tasks)))


def export_sql_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the star schema as SQL views and export the standard analyses and inventory KPIs under `sql/`.

    Returns one row per exported row or KPI: `export_name`, its first column as `label`, and its primary metric.
    """
    export_dir = files.join_path(
        output_dir or new_scratch_path(spark, "analysis"), SQL_FOLDER
    )
    star = read_star(spark, data_dir)
    register_views(star)
    kpis = inventory.compute_kpis(
        inventory.build_stock_position(star.inventory, star.plants, star.products)
    )
    exports, published_kpis = run_concurrently(
        spark,
        lambda: export_queries(spark, load_standard_queries(), export_dir),
        lambda: files.publish_json(kpis, export_dir, INVENTORY_KPIS),
    )
    exports[INVENTORY_KPIS] = published_kpis.unpivot(
        [], published_kpis.columns, "figure", "value"
    )
    return reporting.digest(
        exports, STANDARD_ANALYSES | {INVENTORY_KPIS: "value"}, "export_name"
    )
