"""Idempotent DDL helpers for databases, tables, views and lookup functions in the Spark catalog."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from sunward.sources.filesystem import FileSystem


class SchemaChangeError(ValueError):
    """Raised when a schema change would drop, reorder or change the type of an existing column."""


def identifier(name: str) -> str:
    """Validate that `name` is an unquoted, optionally qualified SQL identifier and return it."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid catalog name.")
    return name


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_location_clause(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause with an absolute path, since Spark resolves relative paths against the warehouse."""
    return f"LOCATION {literal(FileSystem(spark, path).qualified(path))}"


def get_appended_columns(
    existing_schema: StructType, target_schema: StructType
) -> list[StructField]:
    """Return the columns that `target_schema` appends to `existing_schema`, rejecting any other change."""
    target_columns = [
        (column.name.lower(), column.dataType.simpleString())
        for column in target_schema
    ]
    for position, column in enumerate(existing_schema):
        data_type = column.dataType.simpleString()
        if target_columns[position : position + 1] != [
            (column.name.lower(), data_type)
        ]:
            raise SchemaChangeError(
                f"The stored column {column.name} {data_type} cannot be dropped, moved or retyped."
            )
    return target_schema.fields[len(existing_schema) :]


def declare_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist. Raise if it exists at another location, which implies another owner."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(name)} {_build_location_clause(spark, location)}"
    )
    actual_location = unquote(spark.catalog.getDatabase(name).locationUri)
    if _build_location_clause(spark, actual_location) != _build_location_clause(
        spark, location
    ):
        raise ValueError(f"The database {name} already exists at {actual_location}.")


def create_or_alter_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    properties: Mapping[str, str] | None = None,
    partition_columns: Sequence[str] = (),
) -> str:
    """Create or alter a Parquet table to match `schema`, and return "created", "widened" or "unchanged".

    Appended columns read as null for existing rows, so no data is rewritten. `partition_columns`
    lists the table's integer partition columns, which are not part of `schema`.
    """
    if not spark.catalog.tableExists(identifier(name)):
        fs = FileSystem(spark, location)
        if not fs.exists(location):
            fs.create_folder(location)
        partition_ddl = ", ".join(
            f"{identifier(column_name)} bigint" for column_name in partition_columns
        )
        partition_clause = f"PARTITIONED BY ({partition_ddl})" if partition_ddl else ""
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} {_build_location_clause(spark, location)}"
        )
        outcome = "created"
    else:
        existing_schema = StructType(
            [
                column
                for column in spark.table(name).schema
                if column.name not in partition_columns
            ]
        )
        new_columns = get_appended_columns(existing_schema, schema)
        if new_columns:
            spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_columns).toDDL()})"
            )
        outcome = "widened" if new_columns else "unchanged"
    if properties:
        properties_sql = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in properties.items()
        )
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({properties_sql})")
    return outcome


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {identifier(name)}").collect())


def add_partitions(
    spark: SparkSession, table: str, partitions: Sequence[Mapping[str, int]]
) -> None:
    """Register a table's partition directories in the catalog, skipping any that are already registered."""
    specs = [
        ", ".join(f"{identifier(key)} = {value:d}" for key, value in partition.items())
        for partition in partitions
    ]
    if specs:
        spark.sql(
            f"ALTER TABLE {identifier(table)} ADD IF NOT EXISTS PARTITION ({') PARTITION ('.join(specs)})"
        )


def publish_view(
    spark: SparkSession, name: str, columns: Sequence[str], query: str
) -> None:
    """Create or replace a permanent, non-materialized view with exactly the given columns."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {identifier(name)} ({', '.join(map(identifier, columns))}) AS {query}"
    )


def register_lookup_function(
    spark: SparkSession, name: str, table: str, key_column: str, value_column: str
) -> None:
    """Create or replace a SQL UDF that looks up its uppercased argument in a catalog table.

    Spark rewrites each call into a join, so no Python runs and permanent views can use the function.
    """
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION {identifier(name)}(wanted STRING) RETURNS STRING
        RETURN (SELECT max({identifier(value_column)}) FROM {identifier(table)} WHERE {identifier(key_column)} = upper(wanted))
        """)
