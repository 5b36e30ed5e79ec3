"""Tests for file I/O, loads and audits: lossless round trips, idempotent reruns and clear errors for bad input."""

from __future__ import annotations

import json
from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from procurelens import schema
from procurelens.errors import (
    ConfigurationError,
    MissingInputError,
    OutputConflictError,
    SchemaMismatchError,
)
from procurelens.jobs import audits
from procurelens.jobs.loading import (
    create_star_schema,
    load_star_schema,
    validated_star_load,
)
from procurelens.plans.profiles import late_by_year
from procurelens.plans.suppliers import supplier_late_ranking
from procurelens.schema import (
    DISRUPTIONS,
    INVENTORY,
    NETWORK,
    ORDERS,
    STAR_TABLES,
    SUPPLIERS,
)
from procurelens.sources import files
from procurelens.sources.layout import conform_to_schema
from procurelens.sources.literals import literal_table
from procurelens.sources.scratch import materialize, release, get_checkpoint_dir
from procurelens.sources.star import read_with_source_columns, read_star, store_table
from procurelens.streaming.jobs import stream_supplier_late_rates
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_column,
    get_executed_plan,
    make_df,
    collect_rows,
    arrow_to_tuples,
    write_tables,
)

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "NA",
        "None",
        "null",
        "\\N",
        " padded ",
        "\ttab\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        'end\\"',
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "\n",
        "#comment",
        "\N{BYTE ORDER MARK}mark",
        "nul\x00",
    ),
    *("größer \U0001f529", "x" * 50_000),
]

VALID_SUPPLIER = dict(
    zip(
        SUPPLIERS.columns,
        [
            "S1",
            "Acme",
            "PE",
            "Peru",
            "America",
            "Tools",
            "Tier 1",
            1990,
            1,
            7,
            1,
            "Low",
            "Y",
            None,
        ],
    )
)
VALID_EDGE = dict(zip(NETWORK.columns[1:], ["S1", "S2", "Material", 1, "N"]))


@pytest.fixture(scope="module")
def csv_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("csv"))
    for table in STAR_TABLES:
        files.write_csv(
            read_with_source_columns(spark, awkward_dir, table).repartition(2),
            output_dir,
            f"{table.name}.csv",
        )
    return output_dir


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [(text, i, text) for i, text in enumerate(EDGE_CASE_STRINGS)]
    df = literal_table(spark, rows, "first string, number int, last string")
    assert_same_rows(collect_rows(files.publish_csv(df, str(tmp_path), "texts")), rows)


@pytest.mark.parametrize("name", ["", "..", "a/..", "notes", "notes.txt"])
def test_publish_only_overwrites_named_spark_datasets(spark, tmp_path, name):
    unrelated_files = [
        tmp_path / "out" / "notes.txt",
        tmp_path / "out" / "notes" / "plan.txt",
    ]
    unrelated_files[1].parent.mkdir(parents=True)
    for path in unrelated_files:
        path.write_text("not ours")
    with pytest.raises(OutputConflictError):
        files.publish_parquet(spark.range(1), str(tmp_path / "out"), name)
    assert all(path.exists() for path in unrelated_files)


def test_reads_csv_and_json_written_by_other_tools(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(
        b'\xef\xbb\xbfname,price\r\n"a, b",1.5\r\nNA,\r\n'
    )
    df = files.read_csv(spark, str(tmp_path / "windows.csv"))
    assert (df.columns, collect_rows(df)) == (
        ["name", "price"],
        [("a, b", 1.5), ("NA", None)],
    )
    (tmp_path / "indented.json").write_text(
        json.dumps({"costs": {"missed": 12}}, indent=2)
    )
    assert collect_rows(
        files.read_json(spark, str(tmp_path / "indented.json")), "costs.missed"
    ) == [(12,)]


def test_csv_load_is_idempotent_and_deduplicates_rows(
    spark, awkward_dir, csv_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    load_star_schema(spark, csv_dir, str(tmp_path))
    summary_df = load_star_schema(spark, csv_dir, str(tmp_path))
    expected = []
    for table in STAR_TABLES:
        raw = arrow_to_tuples(pq.read_table(f"{awkward_dir}/{table.name}.parquet"))
        assert_same_rows(
            collect_rows(spark.sql(f"SELECT * FROM {table.name}")), set(raw)
        )
        for column, values in zip(table.columns, zip(*set(raw))):
            expected.append(
                (
                    table.name,
                    column,
                    len(raw),
                    len(values),
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert_same_rows(collect_rows(summary_df), expected)
    assert {table.name for table in STAR_TABLES} <= {
        table.name for table in spark.catalog.listTables()
    }
    assert (tmp_path / "notes.txt").exists()


def test_csv_read_normalizes_headers_reorders_columns_and_fills_defaults(
    spark, tmp_path
):
    header = "Annual Flow (USD),Edge ID,Source Supplier ID,Target Supplier ID,Dependency Type,Note"
    (tmp_path / f"{NETWORK.name}.csv").write_text(f"{header}\n1.50,E1,NA,None,,hello\n")
    assert collect_rows(read_star(spark, str(tmp_path)).network) == [
        ("E1", "NA", "None", None, 1.5, "N")
    ]


def test_load_does_not_drop_managed_table(spark, empty_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS theirs")
    spark.range(3).write.saveAsTable("theirs.dim_plants")
    with pytest.raises(
        OutputConflictError, match="theirs.dim_plants is a managed table"
    ):
        load_star_schema(spark, empty_dir, database="theirs")
    assert spark.table("theirs.dim_plants").count() == 3


def test_reports_match_for_csv_and_parquet_input(spark, awkward_dir, csv_dir):
    assert collect_rows(supplier_late_ranking(spark, csv_dir)) == collect_rows(
        supplier_late_ranking(spark, awkward_dir)
    )


def test_reports_on_loaded_tables_prune_unused_columns(spark, awkward_dir, tmp_path):
    load_star_schema(spark, awkward_dir, str(tmp_path))
    report_df = late_by_year(spark, str(tmp_path))
    assert (
        "ReadSchema: struct<fiscal_year:int,on_time_delivery:string>"
        in get_executed_plan(report_df)
    )
    assert collect_rows(report_df) == collect_rows(late_by_year(spark, awkward_dir))


def test_rows_inserted_into_catalog_table_are_deduplicated_on_read(spark, tmp_path):
    create_star_schema(spark, str(tmp_path))
    assert all(spark.table(table.name).schema == table.schema for table in STAR_TABLES)
    make_df(spark, NETWORK, [VALID_EDGE | {"edge_id": "E1"}] * 2).write.insertInto(
        NETWORK.name
    )
    assert (
        spark.table(NETWORK.name).count(),
        read_star(spark, str(tmp_path)).network.count(),
    ) == (2, 1)


def test_replaced_part_file_is_deduplicated_on_read(spark, tmp_path):
    store_table(
        make_df(spark, NETWORK, [VALID_EDGE]).coalesce(1), str(tmp_path), NETWORK
    )
    (part_file,) = (tmp_path / f"{NETWORK.name}.parquet").glob("part-*")
    make_df(spark, NETWORK, [VALID_EDGE | {"edge_id": "E1"}] * 2).coalesce(
        1
    ).write.parquet(str(tmp_path / "other"))
    (new_file,) = (tmp_path / "other").glob("part-*")
    part_file.write_bytes(new_file.read_bytes())
    part_file.with_name(f".{part_file.name}.crc").write_bytes(
        new_file.with_name(f".{new_file.name}.crc").read_bytes()
    )
    assert read_star(spark, str(tmp_path)).network.count() == 1


def test_single_line_csv_is_split_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "60k"})
    texts = [
        text for text in EDGE_CASE_STRINGS if not {"\n", "\r"} & set(text or "")
    ] * 5
    rows = [(text, i, text) for i, text in enumerate(texts)]
    source_df = literal_table(spark, rows, "first string, number int, last string")
    path = files.write_csv(source_df.coalesce(1), str(tmp_path), "texts")
    loaded_df = files.read_csv(spark, path, source_df.schema, single_line=True)
    assert (
        len(loaded_df.inputFiles()) == 1
        and loaded_df.select(F.spark_partition_id()).distinct().count() > 3
    )
    assert_same_rows(collect_rows(loaded_df), rows)


def test_single_line_load_rejects_multiline_records(spark, csv_dir, tmp_path):
    with pytest.raises(
        SchemaMismatchError, match=f"{SUPPLIERS.name}.csv.* line break inside quotes"
    ):
        load_star_schema(
            spark, csv_dir, str(tmp_path), single_line=[ORDERS.name, SUPPLIERS.name]
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("query", [late_by_year, stream_supplier_late_rates])
def test_missing_parquet_column_raises_schema_mismatch(spark, tmp_path, query):
    renamed = make_arrow_table(ORDERS, [{}]).rename_columns(
        {"total_value_usd": "value"}
    )
    pq.write_table(renamed, tmp_path / f"{ORDERS.name}.parquet")
    with pytest.raises(SchemaMismatchError, match="total_value_usd is absent"):
        query(spark, str(tmp_path))


def test_composite_keys_with_same_concatenation_are_not_duplicates(spark, tmp_path):
    keys = [("A|B", "C", 2024), ("A", "B|C", 2024)]
    rows = [dict(zip(INVENTORY.natural_key, key)) for key in keys]
    assert audits.duplicate_key_report(
        spark, write_tables(tmp_path, {INVENTORY: rows})
    ).isEmpty()


def test_loading_empty_tables(spark, empty_dir):
    assert Counter(
        row[2:] for row in collect_rows(load_star_schema(spark, empty_dir))
    ) == {(0, 0, 0, 0): 81}


def test_load_refuses_to_overwrite_input(spark, empty_dir):
    with pytest.raises(OutputConflictError, match="folder that it reads"):
        load_star_schema(spark, empty_dir, f"{empty_dir}/")


def test_rejected_rows_are_quarantined_intact_with_first_violation(spark, tmp_path):
    supplier_overrides = {
        "S1": {},
        "S2": {"supplier_name": ""},
        "S3": {"supplier_name": None, "tier": "Tier 9"},
        "S4": {"country_code": "DEU", "tier": "Tier 9"},
        "S5": {"risk_band": "low"},
    }
    edges = [
        ("E1", {}, "accepted"),
        ("E2", {"target_supplier_id": "S1"}, "check"),
        ("E2", {"target_supplier_id": "S9"}, "duplicate_key"),
        ("E3", {"target_supplier_id": "S9"}, "orphan"),
        ("E4", {"target_supplier_id": "S5"}, "orphan"),
    ]
    edge_rows = [
        VALID_EDGE | {"edge_id": key} | overrides for key, overrides, _ in edges
    ]
    supplier_rows = [
        VALID_SUPPLIER | {"supplier_id": key} | overrides
        for key, overrides in supplier_overrides.items()
    ]
    data_dir = write_tables(
        tmp_path / "in", {SUPPLIERS: supplier_rows * 2, NETWORK: edge_rows * 2}
    )
    for _ in range(2):
        validated_star_load(spark, data_dir, str(tmp_path / "out"))
    quarantine_dir = tmp_path / "out" / "quarantine"
    rejected = collect_rows(
        spark.read.parquet(str(quarantine_dir / SUPPLIERS.name)),
        "supplier_id",
        "outcome",
    )
    assert sorted(rejected) == [("S3", "missing"), ("S4", "too_long"), ("S5", "check")]
    expected = [
        (*row, outcome)
        for row, (_, _, outcome) in zip(
            arrow_to_tuples(make_arrow_table(NETWORK, edge_rows)), edges
        )
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(str(quarantine_dir / NETWORK.name))),
        expected[1:],
    )
    assert collect_column(spark.table(NETWORK.name), "edge_id") == ["E1"]


def test_validated_tables_pass_every_audit(spark, small_dir, tmp_path):
    output_dir = str(tmp_path)
    assert (
        validated_star_load(spark, small_dir, output_dir)
        .where("outcome = 'accepted'")
        .count()
        == 8
    )
    assert set(
        collect_column(audits.column_rule_violations(spark, output_dir), "violations")
    ) == {0}
    assert set(
        collect_column(audits.domain_rule_violations(spark, output_dir), "violations")
    ) == {0}
    assert audits.duplicate_key_report(spark, output_dir).isEmpty()
    assert audits.orphan_references(spark, output_dir).isEmpty()


@pytest.mark.parametrize(
    ("audit", "dataset", "labels", "count"),
    [
        (
            audits.column_rule_violations,
            "column_offenders",
            ["column_name"],
            "violations",
        ),
        (audits.domain_rule_violations, "rule_offenders", ["rule_name"], "violations"),
        (
            audits.duplicate_key_report,
            "conflicting_rows",
            ["key_name", "key_value"],
            "nullif(distinct_rows, 1)",
        ),
        (
            audits.orphan_references,
            "orphan_rows",
            ["column_name", "missing_value"],
            "orphan_rows",
        ),
    ],
)
def test_audit_detail_rows_match_summary_counts(
    spark, awkward_dir, tmp_path, audit, dataset, labels, count
):
    summary_df = (
        audit(spark, awkward_dir, str(tmp_path))
        .selectExpr("table_name", *labels, f"{count} AS n")
        .where("n > 0")
    )
    detail_df = spark.read.parquet(str(tmp_path / dataset))
    assert_same_rows(
        collect_rows(detail_df.groupBy("table_name", *labels).count()),
        collect_rows(summary_df),
    )
    sample_row = detail_df.where(f"table_name = '{ORDERS.name}'").first()
    assert list(json.loads(sample_row.row_json)) == ORDERS.columns


def test_schema_declares_all_expected_constraints():
    fields = [column for table in STAR_TABLES for column in table.fields]
    assert len(fields) == 81
    optional = [column.name for column in fields if not column.required]
    assert optional == ["certifications", "actual_delivery", "end_date"]
    assert sum(column.default is not None for column in fields) == 11
    assert all(column.length for column in fields if column.data_type == schema.TEXT)
    for constraint_type, count in {"checks": 17, "keys": 10, "references": 9}.items():
        assert (
            sum(len(getattr(table, constraint_type)) for table in STAR_TABLES) == count
        )


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    source_df = make_df(spark, DISRUPTIONS, [{}]).drop(
        "financial_loss_usd", "is_resolved", "end_date"
    )
    conformed_df = conform_to_schema(source_df, DISRUPTIONS)
    assert conformed_df.columns == DISRUPTIONS.columns
    assert collect_rows(
        conformed_df,
        "financial_loss_usd",
        "is_resolved",
        "alternative_supplier_activated",
    ) == [(0, "N", None)]


def test_schema_mismatch_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    partial_table = make_arrow_table(NETWORK, []).drop_columns("annual_flow_usd")
    renamed = partial_table.rename_columns({"dependency_type": "annual_flow_usd"})
    pq.write_table(renamed, tmp_path / f"{NETWORK.name}.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="dependency_type is absent.*annual_flow_usd is string",
    ):
        audits.column_rule_violations(spark, data_dir)


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="dim_plants.parquet"):
        read_star(spark, str(tmp_path)).plants.count()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_release_deletes_only_materialized_intermediate_results(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    published_df = files.publish_parquet(spark.range(3), str(tmp_path), "theirs")
    paths = materialized_df.inputFiles()[0], published_df.inputFiles()[0]
    release(materialized_df, published_df)
    assert [files.exists(spark, path) for path in paths] == [False, True]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
