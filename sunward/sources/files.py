"""Distributed listing and reading of many small files.

Spark's `binaryFile` source skips empty and hidden files, and holds the whole listing on the driver.
Here the listing is a DataFrame, so it can be compared with known files before any file is opened.
Tasks access storage through `pyarrow.fs`, using the credentials of the executor's environment.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sunward.session import ship_package
from sunward.sources.filesystem import FileSystem
from sunward.sources.scratch import materialize

_ENTRY_SCHEMA = "path string, length bigint, modified_ns bigint, is_file boolean"
_ARROW_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "modified_ns": pa.int64(),
        "is_file": pa.bool_(),
    }
)
_ENTRIES_PER_PAGE = 1000
_BYTES_PER_BATCH = 32 << 20


def to_arrow_uri(path: str) -> str:
    """Convert a fully qualified Hadoop path to a URI that `pyarrow.fs` can open on any node."""
    scheme, _, rest = path.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def resolve_arrow_uri(spark: SparkSession, directory: str) -> str:
    return to_arrow_uri(FileSystem(spark, directory).qualified(directory))


def _iter_listing_pages(
    fs: arrow_fs.FileSystem, root: str, directory: str
) -> Iterator[list[str]]:
    """Yield the paths of a directory's entries, one page at a time."""
    full_path = posixpath.join(root, directory)
    if isinstance(fs, arrow_fs.LocalFileSystem):
        names = (entry.name for entry in os.scandir(full_path))
    else:
        names = (
            entry.base_name
            for entry in fs.get_file_info(arrow_fs.FileSelector(full_path))
        )
    while page := [
        posixpath.join(directory, name) for name in islice(names, _ENTRIES_PER_PAGE)
    ]:
        yield page


def _stat_paths(fs: arrow_fs.FileSystem, root: str, paths: list[str]) -> pa.RecordBatch:
    """Return metadata for each path that is an existing file or directory."""
    entries = [
        dict(
            zip(
                _ARROW_ENTRY_SCHEMA.names,
                (path, info.size, info.mtime_ns, info.is_file),
            )
        )
        for path, info in zip(
            paths, fs.get_file_info([posixpath.join(root, path) for path in paths])
        )
        if info.is_file or info.type == arrow_fs.FileType.Directory
    ]
    return pa.RecordBatch.from_pylist(entries, _ARROW_ENTRY_SCHEMA)


def list_files(
    spark: SparkSession, directory: str, manifest: DataFrame | None = None
) -> DataFrame:
    """List all files currently under `directory` as (path, length, modified_ns), with `path` relative to it.

    The traversal is breadth-first. A single task lists each directory, page by page on a mounted file system,
    and the paths are repartitioned to fetch their metadata in parallel. Arrow has no paginated listing for object
    stores, so for a very large directory there, pass a `manifest` with the `path` of each file, such as the
    store's inventory. This skips directory listing entirely.
    """
    ship_package(spark)
    uri = resolve_arrow_uri(spark, directory)

    def repartition_paths(df: DataFrame) -> DataFrame:
        return df.select("path").repartition(
            spark.sparkContext.defaultParallelism, "path"
        )

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                for page in _iter_listing_pages(fs, root, path):
                    yield pa.record_batch({"path": page})

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            yield _stat_paths(fs, root, batch["path"].to_pylist())

    root_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    paths_df = (
        root_df.mapInArrow(list_children, "path string")
        if manifest is None
        else manifest
    )
    levels = []
    while True:
        levels.append(
            materialize(
                repartition_paths(paths_df).mapInArrow(fetch_metadata, _ENTRY_SCHEMA)
            )
        )
        directories_df = levels[-1].where(~col("is_file"))
        if directories_df.isEmpty():
            return reduce(DataFrame.union, levels).where("is_file").drop("is_file")
        paths_df = repartition_paths(directories_df).mapInArrow(
            list_children, "path string"
        )


def read_files(files_df: DataFrame, directory: str) -> DataFrame:
    """Read the file at each row's `path`, relative to `directory`, into a new binary `content` column."""
    spark = files_df.sparkSession
    ship_package(spark)
    uri = resolve_arrow_uri(spark, directory)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), start=1):
                with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    contents.append(stream.readall())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or files_read == batch.num_rows:
                    chunk = batch.slice(files_read - len(contents), len(contents))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = files_df.withColumn("content", lit(None).cast("binary")).schema
    return files_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(read_contents, schema)
