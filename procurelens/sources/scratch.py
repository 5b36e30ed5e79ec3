"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir` so that they outlive executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from procurelens.errors import ConfigurationError
from procurelens.sources.files import join_path, resolve_hadoop_path

# Writer options for intermediate results as large as a fact table.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_master(master: str) -> bool:
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_master(sc.master):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="procurelens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(
        get_checkpoint_dir(spark), "procurelens", f"{prefix}-{uuid.uuid4().hex}"
    )


def write_intermediate(spark: SparkSession, write_fn: Callable[[str], None]) -> str:
    """Call `write_fn` with a new scratch path and return the path. It is deleted when the application exits."""
    path = new_scratch_path(spark, "intermediate")
    write_fn(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(
    frame: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `frame` to the checkpoint directory as Parquet and read it back.

    This truncates the lineage, so recovering from executor loss only takes a re-read. Parquet also enables column
    pruning and provides size statistics for broadcast join decisions. `options` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    path = write_intermediate(spark, frame.write.options(**(options or {})).parquet)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def ensure_materialized(frame: DataFrame) -> DataFrame:
    """Materialize `frame` unless it is already a result of `materialize`."""
    return frame if frame in _MATERIALIZED_PATHS else materialize(frame)


def release(*frames: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must no longer be in use. Other DataFrames are ignored."""
    for frame in frames:
        if path := _MATERIALIZED_PATHS.pop(frame, None):
            file_system, hadoop_path = resolve_hadoop_path(frame.sparkSession, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def materialize_and_release(frame: DataFrame, *upstream_dfs: DataFrame) -> DataFrame:
    """Materialize the result of an iteration, then release the `upstream_dfs` it was computed from."""
    materialized_df = materialize(frame)
    release(*upstream_dfs)
    return materialized_df
