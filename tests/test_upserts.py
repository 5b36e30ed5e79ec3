"""Test that batching, replays and restarts do not change keyed table, order merge or streaming results."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from procurelens.jobs.orders import merge_order_updates
from procurelens.jobs.orders_sql import MERGE_ORDER_UPDATES_SQL
from procurelens.schema import DISRUPTIONS, ORDER_UPDATES, ORDERS
from procurelens.sources.keyed_table import KeyedTable
from procurelens.sources.literals import literal_table
from procurelens.streaming import jobs, jobs_sql
from procurelens.streaming.runtime import StreamSettings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    collect_rows,
    write_tables,
)

STREAMS = [
    (jobs.stream_order_state, ORDER_UPDATES, jobs_sql.STREAM_ORDER_STATE_SQL),
    (jobs.stream_supplier_late_rates, ORDERS, jobs_sql.STREAM_SUPPLIER_LATE_RATES_SQL),
    (jobs.stream_disruption_losses, DISRUPTIONS, jobs_sql.STREAM_DISRUPTION_LOSSES_SQL),
    (
        jobs.stream_intervention_alerts,
        ORDER_UPDATES,
        jobs_sql.STREAM_INTERVENTION_ALERTS_SQL,
    ),
]
KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        compact_every=3,
    )


def test_upsert_replaces_all_rows_for_key_across_compaction(spark, table):
    assert (table.version, collect_rows(table.read())) == (-1, [])
    expected = [("a", 1), ("a", 2), ("b", 1), ("b", 2), (None, 1)]
    table.replace(literal_table(spark, expected, KEY_VALUE_SCHEMA))
    for change in [("a", 3), (None, 4), ("a", None), ("c", 6), ("c", 7)]:
        table.upsert(literal_table(spark, [change], KEY_VALUE_SCHEMA))
        expected = [row for row in expected if row[0] != change[0]] + [change]
        assert_same_rows(collect_rows(table.read()), expected)
    active_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    assert len(table.superseded()) == 4 and not active_dirs & {
        Path(path).name for path in table.superseded()
    }


def test_writer_drops_only_its_own_superseded_versions(spark, table, tmp_path):
    previous_writer = replace(table)
    previous_writer.replace(literal_table(spark, [("first", 0)], KEY_VALUE_SCHEMA))
    for value in range(1, 8):
        table.upsert(literal_table(spark, [("a", value)], KEY_VALUE_SCHEMA))
        table.drop_superseded()
    retained_versions = {
        (path.name.split("-")[0], int(path.name.split("-")[1]))
        for path in tmp_path.iterdir()
    }
    assert retained_versions == {
        *(("snapshot", v) for v in (0, 3, 6)),
        *(("changes", v) for v in range(4, 8)),
    }
    assert_same_rows(collect_rows(table.read()), [("first", 0), ("a", 7)])


def test_uncommitted_upsert_is_not_visible_and_replayed_version_is_skipped(
    spark, table, tmp_path
):
    table.upsert(literal_table(spark, [("a", 1)], KEY_VALUE_SCHEMA), version=0)
    table.upsert(literal_table(spark, [("lost", 2)], KEY_VALUE_SCHEMA), version=1)
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert collect_rows(table.read()) == [("a", 1)]
    for value in (3, 4):
        table.upsert(literal_table(spark, [("a", value)], KEY_VALUE_SCHEMA), version=1)
    assert collect_rows(table.read()) == [("a", 3)]


class IncrementalFeed:
    """A copy of a dataset directory in which one table is delivered incrementally as four overlapping files."""

    def __init__(self, source, table, target_dir):
        self.folder = str(target_dir)
        self._files = target_dir / f"{table.name}.parquet"
        shutil.copytree(
            source, target_dir, ignore=shutil.ignore_patterns(self._files.name)
        )
        self._files.mkdir()
        self._rows = pq.read_table(f"{source}/{self._files.name}")

    def deliver(self, *parts, name=None):
        part_size = self._rows.num_rows // 4
        for part in parts:
            pq.write_table(
                self._rows.slice(part * part_size, part_size + 10),
                self._files / f"{name or part}.parquet",
            )


@pytest.mark.parametrize("arrival", [(0, 1, 2, 3), (3, 1, 0, 2, 1)])
def test_merge_is_idempotent_and_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, arrival
):
    feed = IncrementalFeed(awkward_dir, ORDER_UPDATES, tmp_path / "in")
    for part in arrival:
        feed.deliver(part, name="this-week")
        merged_df = merge_order_updates(spark, feed.folder, str(tmp_path / "out"))
    assert_matches_sql(merged_df, awkward_dir, MERGE_ORDER_UPDATES_SQL)


@pytest.mark.parametrize(
    ("stream", "source", "statement"),
    STREAMS,
    ids=[case[0].__name__ for case in STREAMS],
)
def test_stream_resumes_after_stop_between_sink_write_and_checkpoint_commit(
    spark, awkward_dir, tmp_path, stream, source, statement
):
    feed = IncrementalFeed(awkward_dir, source, tmp_path / "in")
    output_dir = tmp_path / "out"
    feed.deliver(3, 1)
    stream(spark, feed.folder, str(output_dir), StreamSettings(max_files=1))
    (commits_dir,) = output_dir.glob("_checkpoints/*/commits")
    for name in ("1", ".1.crc"):
        (commits_dir / name).unlink()
    feed.deliver(0, 2)
    assert_matches_sql(
        stream(spark, feed.folder, str(output_dir)), awkward_dir, statement
    )
    assert_matches_sql(
        stream(spark, feed.folder, str(output_dir)), awkward_dir, statement
    )


def test_stream_resumes_after_failed_write(spark, awkward_dir, tmp_path, monkeypatch):
    stream, source, statement = STREAMS[1]
    feed = IncrementalFeed(awkward_dir, source, tmp_path / "in")
    original_upsert = KeyedTable.upsert
    feed.deliver(0, 1, 2, 3)

    def fail_on_second_batch(self, batch_df, version):
        if version == 1:
            batch_df.count()
            raise OSError("the disk is gone")
        original_upsert(self, batch_df, version)

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="the disk is gone"
    ):
        patch.setattr(KeyedTable, "upsert", fail_on_second_batch)
        stream(spark, feed.folder, str(tmp_path / "out"), StreamSettings(max_files=2))
    assert_matches_sql(
        stream(spark, feed.folder, str(tmp_path / "out")), awkward_dir, statement
    )


def test_deduplication_state_stores_null_aware_row_hashes(spark, tmp_path):
    order = {"po_id": "P", "supplier_id": "S", "order_date": "2024-01-01"}
    variants = [
        {},
        {},
        {"status": ""},
        {"status": "null"},
        {"product_id": "A"},
        {"plant_id": "A"},
    ]
    data_dir = write_tables(
        tmp_path / "in", {ORDERS: [order | variant for variant in variants]}
    )

    assert collect_rows(
        jobs.stream_supplier_late_rates(spark, data_dir, str(tmp_path / "out")),
        "orders",
    ) == [(5,)]

    (checkpoint,) = map(str, (tmp_path / "out" / "_checkpoints").iterdir())
    state_metadata_df = (
        spark.read.format("state-metadata")
        .load(checkpoint)
        .where("operatorName = 'dedupe'")
    )
    assert state_metadata_df.count() == 2
    for operator_id in collect_column(state_metadata_df, "operatorId"):
        keys_df = (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(checkpoint)
            .select("key.*")
        )
        assert keys_df.drop("_salt").dtypes == [("_identity", "binary")]
        assert {len(digest) for digest in collect_column(keys_df, "_identity")} == {32}


def test_stream_reads_partitioned_directory(spark, awkward_dir, tmp_path):
    stream, source, statement = STREAMS[1]
    name = f"{source.name}.parquet"
    spark.read.parquet(f"{awkward_dir}/{name}").write.partitionBy("order_date").parquet(
        str(tmp_path / name)
    )
    result_df = stream(
        spark, str(tmp_path), settings=StreamSettings(spread_copies=False)
    )
    assert_matches_sql(result_df, awkward_dir, statement)


@pytest.mark.parametrize(("stream", "source"), [case[:2] for case in STREAMS[::3]])
def test_stream_starts_with_empty_source_directory(
    spark, awkward_dir, tmp_path, stream, source
):
    original_conf = spark.conf.getAll
    assert stream(
        spark, IncrementalFeed(awkward_dir, source, tmp_path / "in").folder
    ).isEmpty()
    assert spark.conf.getAll == original_conf
