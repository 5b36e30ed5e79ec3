"""Shared helpers for the streaming jobs: reading a table as a stream, deduplication, and exactly-once writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from procurelens.errors import MissingInputError
from procurelens.schema import Table
from procurelens.sources import files
from procurelens.sources.keyed_table import KeyedTable
from procurelens.sources.layout import conform_to_schema
from procurelens.sources.scratch import is_local_master

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size limits and trigger settings for a stream.

    Without an `interval`, the stream processes all available files and stops, and the next run resumes from the
    checkpoint. With one, such as "1 minute", it keeps running. `max_files` overrides `max_bytes`.

    `spread_copies` enables salted deduplication. Disabling it halves the state size and suits feeds with no heavily
    duplicated rows. It cannot be changed once the stream has run.

    A stream deletes the superseded table versions that it wrote, but retains `spared_snapshots` generations that
    slow readers may still be using.
    """

    max_bytes: int = 64 * 2**30
    max_files: int | None = None
    interval: str | None = None
    spread_copies: bool = True
    spared_snapshots: int = 1

    @property
    def read_limit(self) -> dict[str, int]:
        return (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, settings: StreamSettings
) -> DataFrame:
    """Read a table's Parquet file or directory as a stream conformed to the table's schema.

    Files present at startup are validated: a missing column gets its default, or raises an error if it has none.
    """
    path = files.join_path(data_dir, f"{table.name}.parquet")
    if not files.exists(spark, path):
        raise MissingInputError(f"{path} does not exist")
    has_all_columns = files.first_file_has_columns(
        spark.read.schema(table.schema).parquet(path), table.columns
    )
    read_schema = table.schema if has_all_columns else spark.read.parquet(path).schema
    if not files.is_folder(spark, path):
        # Spark accepts a single file as a streaming source only when the path is a glob pattern.
        path = files.join_path(data_dir, f"{{{table.name}}}.parquet")
    return conform_to_schema(
        spark.readStream.schema(read_schema)
        .options(**settings.read_limit)
        .parquet(path),
        table,
    )


def _state_key(keys: Sequence[str]) -> Column:
    """Return a single key column as is, or a SHA-256 hash of several in which null is distinct from every value."""
    return (
        F.col(keys[0])
        if len(keys) == 1
        else F.unhex(F.sha2(F.to_json(F.struct(*keys)), 256))
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], settings: StreamSettings
) -> DataFrame:
    """Deduplicate a stream on `keys`, keeping the first row no matter how late its duplicates arrive.

    The state holds only a compact key per row. Streaming deduplication shuffles all duplicates of a row to one task
    with no partial aggregation. To avoid skew, rows are first salted with their input partition ID and deduplicated,
    which spreads a hot key over many tasks.
    """
    stream = stream.withColumn("_identity", _state_key(keys))
    if settings.spread_copies:
        stream = (
            stream.withColumn("_salt", F.spark_partition_id())
            .dropDuplicates(["_identity", "_salt"])
            .drop("_salt")
        )
    return stream.dropDuplicates(["_identity"]).drop("_identity")


def _run(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    settings: StreamSettings,
) -> None:
    """Run a streaming query until it terminates, checkpointing under `output_dir`.

    These streams accept arbitrarily late data, so their state has no watermark and grows with the input. Unless the
    session configures a state store, state is kept on disk in RocksDB rather than on the executor heap.
    """
    writer = writer.trigger(**settings.trigger)
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local_master(spark.sparkContext.master):
        # Each shuffle partition has its own state stores, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    temporary_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in temporary_conf.items():
        spark.conf.set(key, value)
    try:
        query = writer.start(
            checkpointLocation=files.join_path(output_dir, "_checkpoints", name)
        )
    finally:
        for key in temporary_conf:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    name: str,
    settings: StreamSettings,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the stored table `name`, and return that table."""
    spark = agg_df.sparkSession
    table = KeyedTable(spark, files.join_path(output_dir, name), agg_df.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version:
            table.upsert(batch_df, batch_id)
            table.drop_superseded(settings.spared_snapshots)
        elif batch_id == table.version:
            # Written before a restart but not committed to the checkpoint. Recompute it so that its state is saved.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise MissingInputError(
                f"{table.folder} is ahead of its stream's checkpoint; use a new output folder"
            )

    _run(
        spark,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        name,
        settings,
    )
    return table.read()


def append_stream(
    stream: DataFrame, output_dir: str, name: str, settings: StreamSettings
) -> DataFrame:
    """Append a stream to the stored table `name`, and return that table."""
    spark = stream.sparkSession
    path = files.join_path(output_dir, name)
    _run(
        spark,
        stream.writeStream.format("parquet").option("path", path),
        output_dir,
        name,
        settings,
    )
    return spark.read.schema(stream.schema).parquet(path)
