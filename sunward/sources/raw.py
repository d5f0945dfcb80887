"""Access to the raw tables and configuration files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sunward.functions.time import timestamp
from sunward.sources import footers
from sunward.sources.catalog import identifier
from sunward.sources.filesystem import FileSystem
from sunward.sources.schemas import EXTERNAL_SCHEMAS, AVAILABLE_AT_COLUMNS, SCHEMAS
from sunward.sources.scratch import new_scratch_path


class SourceError(ValueError):
    """Raised when a raw table cannot be read or does not match its declared schema."""


@contextmanager
def reading(name: str) -> Iterator[None]:
    """Re-raise Spark errors inside the block as a `SourceError` that names the table."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        raise SourceError(f"Source {name} cannot be read.") from exc


def _read_file_schemas(
    spark: SparkSession, paths: Mapping[str, str]
) -> list[tuple[str, str, footers.ColumnTypes | None]]:
    files_by_name, merged_schemas = {}, []
    for name, path in paths.items():
        with reading(name):
            if footers.arrow_can_open(spark, path):
                files_by_name[name] = footers.list_data_files(spark, path)
            else:
                merged_schemas.append(
                    (name, path, footers.read_merged_columns(spark, path))
                )
    return footers.read_file_schemas(files_by_name) + merged_schemas


@lru_cache(maxsize=256)
def _get_common_columns(
    spark: SparkSession, name: str, path: str, modified_at: float
) -> frozenset[str] | None:
    """Return the columns present in every file of a table, or None if it has no files or an unreadable one.

    This runs a Spark job, so the result is cached until the table's `modified_at` changes.
    """
    schemas = [columns for _, _, columns in _read_file_schemas(spark, {name: path})]
    return (
        frozenset.intersection(*map(frozenset, schemas))
        if schemas and None not in schemas
        else None
    )


def _find_schema_errors(
    name: str, actual_types: footers.ColumnTypes | None, location: str = ""
) -> Iterator[str]:
    if actual_types is None:
        yield f"Source {name} cannot be read{location}."
        return
    for column in StructType.fromDDL(SCHEMAS[name]):
        expected_type = column.dataType.simpleString()
        if column.name not in actual_types:
            yield f"Source {name} lacks column {column.name}{location}."
        elif actual_types[column.name] not in (expected_type, None):
            yield f"Source {name} has column {column.name} as {actual_types[column.name]}, not {expected_type}{location}."


@dataclass(frozen=True)
class Sources:
    """The raw tables, each read from `<data_dir>/<name>.parquet` unless overridden.

    Configuration files come from `stage_dir` if it is set, and otherwise from the `stage_files` table.
    """

    spark: SparkSession
    data_dir: str
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    stage_dir: str | None = None
    catalog_names: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table using its declared schema.

        A column missing from any file is omitted rather than read as nulls, so only the queries that
        need it fail. Use `check` to require all columns.
        """
        if name in self.tables:
            return self.tables[name]
        path = self._path(name)
        with reading(name):
            common_columns = _get_common_columns(
                self.spark, name, path, FileSystem(self.spark, path).modified_at(path)
            )
            if common_columns is None:
                raise SourceError(f"Source {name} cannot be read.")
            schema = StructType(
                [
                    column
                    for column in StructType.fromDDL(SCHEMAS[name])
                    if column.name in common_columns
                ]
            )
            return self.spark.read.schema(schema).parquet(path)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def check(self, names: Iterable[str] = tuple(EXTERNAL_SCHEMAS)) -> None:
        """Raise a `SourceError` listing any file's missing columns and type mismatches. Extra columns are allowed."""
        errors, paths = [], {}
        for name in names:
            if name in self.tables:
                errors += _find_schema_errors(
                    name,
                    {
                        column.lower(): dtype
                        for column, dtype in self.tables[name].dtypes
                    },
                )
            else:
                paths[name] = self._path(name)
        schemas = _read_file_schemas(self.spark, paths)
        for name, file, columns in schemas:
            errors += _find_schema_errors(name, columns, f" in {file}")
        errors += [
            f"Source {name} has no file."
            for name in sorted(paths.keys() - {name for name, _, _ in schemas})
        ]
        if errors:
            raise SourceError(" ".join(errors))

    def sql_name(self, name: str) -> str:
        """Return a table's SQL identifier, usable in permanent views. Path-based tables are re-listed on each use."""
        if name in self.catalog_names:
            return identifier(self.catalog_names[name])
        if name in self.tables:
            raise SourceError(
                f"A view cannot read source {name} from a DataFrame; use `with_catalog_tables`."
            )
        path = FileSystem(self.spark, self.data_dir).qualified(self._path(name))
        return f"parquet.`{path.replace('`', '``')}`"

    def config_file(self, path: str) -> DataFrame:
        """Read a configuration file as a single row with its full text in `content`."""
        if self.stage_dir:
            return self.spark.read.text(
                f"{self.stage_dir}/{path}", wholetext=True
            ).toDF("content")
        return self["stage_files"].where(col("path") == path).select("content")

    def staged(self) -> Sources:
        """Return these sources with a `stage_dir`, extracting `stage_files` to a scratch directory if it is unset.

        That table is safe to collect: it holds a few small files per branch, regardless of data volume.
        """
        if self.stage_dir:
            return self
        stage_dir = new_scratch_path(self.spark, "stage")
        fs = FileSystem(self.spark, stage_dir)
        for path, content in self["stage_files"].select("path", "content").collect():
            if ".." in path.split("/"):
                raise SourceError(
                    f"Source stage_files has a path that leads out of the stage: {path}"
                )
            fs.create_file(f"{stage_dir}/{path}", content.encode())
        return replace(self, stage_dir=stage_dir)

    def with_tables(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden by DataFrames."""
        names = {
            name: table
            for name, table in self.catalog_names.items()
            if name not in tables
        }
        return replace(self, tables={**self.tables, **tables}, catalog_names=names)

    def with_catalog_tables(self, **names: str) -> Sources:
        """Return a copy that reads the given tables from the catalog, where published views can also read them."""
        tables = {name: self.spark.table(table) for name, table in names.items()}
        return replace(
            self,
            tables={**self.tables, **tables},
            catalog_names={**self.catalog_names, **names},
        )

    def split_at(self, cutoff: datetime) -> tuple[Sources, Sources]:
        """Split the feeds into rows available before `cutoff` and at or after it. Other tables are unfiltered in both."""
        before_cutoff = {
            name: col(column) < timestamp(cutoff)
            for name, column in AVAILABLE_AT_COLUMNS.items()
        }
        return (
            self.with_tables(
                **{
                    name: self[name].where(predicate)
                    for name, predicate in before_cutoff.items()
                }
            ),
            self.with_tables(
                **{
                    name: self[name].where(~predicate)
                    for name, predicate in before_cutoff.items()
                }
            ),
        )


def read_feed_stream(
    spark: SparkSession, directory: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read the Parquet files arriving in `directory` as a stream with an explicit schema."""
    return spark.readStream.schema(schema).options(**options).parquet(directory)
