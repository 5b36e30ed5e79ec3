"""Read and write CSV, JSON, text and Parquet datasets on any Hadoop-compatible file system.

Writers take a folder and a dataset name and overwrite only that dataset, leaving the rest of the folder untouched.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from procurelens.errors import (
    MissingInputError,
    OutputConflictError,
    SchemaMismatchError,
)

# RFC 4180: quotes are doubled; backslashes and whitespace are preserved. Null is an empty field, an empty string is "".
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches a line of zero or more complete fields followed by an unterminated quoted field.
_ENDS_INSIDE_QUOTES = r"""^(?:(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?,)*+"(?:[^"]++|"")*+$"""
_COLUMN_TYPES = "_schema.json"


def join_path(folder: str, *names: str) -> str:
    """Join path parts; works for URIs as well as local paths."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def stamp(spark: SparkSession, path: str) -> str:
    """Fingerprint the data files at `path` by name, size and modification time, without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    )
    return "{}:{}".format(*files_df.agg(F.count("*"), digest).collect()[0])


def first_file_has_columns(parquet: DataFrame, columns: Sequence[str]) -> bool:
    """Check the first Parquet file's footer for `columns` without running a Spark job. True if there are no files."""
    spark = parquet.sparkSession
    paths = parquet._jdf.inputFiles()
    if not len(paths):
        return True
    jvm = spark._jvm
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(paths[0])
    )
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    file_schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getFileMetaData()
        .getSchema()
    )
    return all(map(file_schema.containsField, columns))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the dataset at `path` has a `_SUCCESS` marker."""
    return exists(spark, join_path(path, "_SUCCESS"))


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def list_committed_datasets(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the committed datasets directly under `folder`."""
    return sorted(
        status.getPath().getParent().getName()
        for status in _glob_status(spark, join_path(folder, "*", "_SUCCESS"))
    )


def _require_overwritable_path(spark: SparkSession, folder: str, name: str) -> str:
    """Validate the dataset name and return its path. Raise if the path exists and contains non-Spark output."""
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise OutputConflictError(f"{name!r} is not the name of a dataset")
    path = join_path(folder, name)
    if exists(spark, path):
        num_entries, num_spark_files = (
            len(_glob_status(spark, join_path(path, pattern)))
            for pattern in ("*", "{part-*,_*,.*}")
        )
        if not is_folder(spark, path) or num_entries != num_spark_files:
            raise OutputConflictError(
                f"{path} was not written by Spark, so it is not replaced"
            )
    return path


def require_committed(spark: SparkSession, path: str, produced_by: str) -> str:
    """Return `path` if its dataset is committed; otherwise raise an error naming the upstream job to run."""
    if not is_committed(spark, path):
        raise MissingInputError(
            f"{path} is missing or incomplete; run {produced_by} first"
        )
    return path


def _require_single_lines(spark: SparkSession, path: str) -> None:
    line = F.col("value")
    unterminated_df = spark.read.text(path).where(
        line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)
    )
    if file := unterminated_df.agg(F.min("_metadata.file_path")).first()[0]:
        raise SchemaMismatchError(
            f"{file} has a line break inside quotes, but was declared to have none"
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read CSV with a header, distinguishing nulls from empty strings. Infer the schema if none is given.

    The read fails if a value cannot be parsed as its type or the header does not match the schema.

    Multiline values are allowed by default, so each file is read by a single task. Set `single_line` if there are
    none, so that files can be split across tasks. This is validated first with a parallel scan of the lines.
    """
    if single_line:
        _require_single_lines(spark, path)
    # Spark reads a quoted empty string as null unless `nullValue` is set; a random UUID will not collide with the data.
    reader = spark.read.options(
        **_CSV_DIALECT,
        multiLine=not single_line,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
        enforceSchema=False,
    )
    return (
        reader.csv(path, inferSchema=True)
        if schema is None
        else reader.schema(schema).csv(path)
    )


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV dataset."""
    return spark.read.options(**_CSV_DIALECT).csv(path).columns


def write_csv(frame: DataFrame, folder: str, name: str) -> str:
    """Overwrite the dataset `name` as CSV with a header and return its path."""
    path = _require_overwritable_path(frame.sparkSession, folder, name)
    frame.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)
    return path


def publish_csv(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the CSV dataset `name`, save its schema in a sidecar file and read the dataset back."""
    spark = frame.sparkSession
    path = write_csv(frame, folder, name)
    write_marker(spark, join_path(path, _COLUMN_TYPES), frame.schema.json())
    return read_csv(spark, path, frame.schema)


def read_published_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by `publish_csv` using its saved schema."""
    schema_json = read_marker(spark, join_path(path, _COLUMN_TYPES))
    if not (schema_json and is_committed(spark, path)):
        raise MissingInputError(f"{path} is missing or incomplete; publish it first")
    return read_csv(spark, path, StructType.fromJson(json.loads(schema_json)))


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read one JSON document per file. Documents may span multiple lines."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def publish_json(document_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the JSON document `name` with the single row of `document_df` and read it back."""
    path = _require_overwritable_path(document_df.sparkSession, folder, name)
    document_df.coalesce(1).write.mode("overwrite").json(path, ignoreNullFields=False)
    return read_json(document_df.sparkSession, path, document_df.schema)


def publish_parquet(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet dataset `name` and read it back."""
    path = _require_overwritable_path(frame.sparkSession, folder, name)
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_text(spark: SparkSession, text: str, folder: str, name: str) -> str:
    """Overwrite the single-file text dataset `name` and return its path."""
    path = _require_overwritable_path(spark, folder, name)
    spark.range(1, numPartitions=1).select(F.lit(text)).write.mode("overwrite").text(
        path
    )
    return path
