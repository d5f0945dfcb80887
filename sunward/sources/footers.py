"""Read the per-file schemas of Parquet tables from their footers.

Spark infers a table's schema from one file, and reads nulls for a column that is missing from another file.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Iterator, Mapping
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_type

from sunward.session import ship_package
from sunward.sources.files import resolve_arrow_uri, to_arrow_uri
from sunward.sources.filesystem import FileSystem

# Maps a file's lowercased column names to their types. Partition columns appear only in the path and map to None.
ColumnTypes = dict[str, str | None]


def arrow_can_open(spark: SparkSession, table_path: str) -> bool:
    try:
        arrow_fs.FileSystem.from_uri(resolve_arrow_uri(spark, table_path))
    except (pa.ArrowException, OSError):
        return False
    return True


def read_merged_columns(spark: SparkSession, table_path: str) -> ColumnTypes:
    """Return the merged schema of a table on storage that only Spark can access. Fails on conflicting column types."""
    warnings.warn(
        f"Arrow cannot open {table_path}, so a column that only some of its files lack goes unnoticed."
    )
    return {
        column.lower(): dtype
        for column, dtype in spark.read.option("mergeSchema", True)
        .parquet(table_path)
        .dtypes
    }


def list_data_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Return a (table, file) row for each file that Spark would read at `table_path`, without opening any."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path)
    )
    return files_df.select(
        lit(FileSystem(spark, table_path).qualified(table_path)).alias("table"),
        col("path").alias("file"),
    )


def _to_spark_type(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except PySparkTypeError:
        return str(arrow_type)


def _read_file_columns(
    fs: arrow_fs.FileSystem, root: str, relative_path: str
) -> ColumnTypes | None:
    try:
        schema = pq.read_metadata(root + relative_path, filesystem=fs).schema
    except (pa.ArrowInvalid, OSError):
        return None
    columns: ColumnTypes = {
        field.name.lower(): _to_spark_type(field.type)
        for field in schema.to_arrow_schema()
    }
    columns |= {
        column.path.lower(): "timestamp"
        for column in schema
        if column.physical_type == "INT96"
    }
    return columns | {
        unquote(name.partition("=")[0]).lower(): None
        for name in relative_path.split("/")[:-1]
        if "=" in name
    }


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables, files = batch["table"].to_pylist(), batch["file"].to_pylist()
        locations = {
            table: arrow_fs.FileSystem.from_uri(to_arrow_uri(table))
            for table in set(tables)
        }
        schemas = [
            json.dumps(_read_file_columns(*locations[table], file.removeprefix(table)))
            for table, file in zip(tables, files)
        ]
        yield batch.select(["name", "file"]).append_column(
            "columns", pa.array(schemas, pa.string())
        )


def read_file_schemas(
    files_by_name: Mapping[str, DataFrame],
) -> list[tuple[str, str, ColumnTypes | None]]:
    """Return (name, first file, columns) for each distinct schema in each table's `list_data_files` output.

    `columns` is None for an unreadable file. Footers are read on the executors, for all tables at once.
    """
    file_dfs = [
        files_df.withColumn("name", lit(name))
        for name, files_df in files_by_name.items()
    ]
    if not file_dfs:
        return []
    ship_package(file_dfs[0].sparkSession)
    footers_df = reduce(DataFrame.union, file_dfs).mapInArrow(
        _read_footers, "name string, file string, columns string"
    )
    distinct_schemas = (
        footers_df.groupBy("name", "columns").agg(F.min("file")).collect()
    )
    return [
        (name, file, json.loads(columns))
        for name, columns, file in sorted(distinct_schemas)
    ]
