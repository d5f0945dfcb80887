"""Data quality checks on the raw tables: readability, completeness and referential integrity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    trim,
    upper,
    when,
)

from sunward.functions.logic import holds
from sunward.sources.raw import Sources, reading
from sunward.sources.schemas import EXTERNAL_SCHEMAS
from sunward.vocabulary import ROUTE_KEYS, STATUS_ROUTE_RENAMES

# One table from each provider's dataset.
PREVIEW_TABLES = ("emissions", "flight_status", "forecast_day", "geo_timeseries", "poi")

# Foreign keys used by the harmonization joins, mapping child column to parent column.
FOREIGN_KEYS = {
    "poi_addresses.poi_id": "poi.poi_id",
    "poi_addresses.address_id": "addresses.address_id",
    "flight_status.flight_id": "emissions.flight_id",
    "addresses.id_city": "geo_index.geo_id",
    "geo_timeseries.geo_id": "geo_index.geo_id",
    "geo_relationships.related_geo_id": "geo_index.geo_id",
}

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def preview(
    sources: Sources, table_names: Iterable[str] = PREVIEW_TABLES, n: int = 100
) -> DataFrame:
    """Return up to `n` arbitrary rows from each table as JSON.

    Rows are fetched eagerly so that a read error identifies its table. `take` stops scanning once it
    has enough rows, whereas a limit inside a query would open every file.
    """

    def fetch_preview(table_name: str) -> dict[str, object]:
        sources.check([table_name])
        with reading(table_name):
            json_rows = [
                text
                for (text,) in sources[table_name]
                .select(to_json(struct("*"), _LOSSLESS_JSON_OPTIONS))
                .take(n)
            ]
        return {
            "source": table_name,
            "n_rows": len(json_rows),
            "preview": f"[{','.join(json_rows)}]",
        }

    previews = [fetch_preview(table_name) for table_name in table_names]
    return sources.spark.createDataFrame(
        previews, "source string, n_rows bigint, preview string"
    )


def count_nulls(
    sources: Sources, table_names: Iterable[str] = tuple(EXTERNAL_SCHEMAS)
) -> DataFrame:
    """Validate the table schemas, then return the row count and null count for each declared column."""

    def count_non_nulls(table_name: str) -> DataFrame:
        table = sources[table_name]
        non_null_counts = create_map(
            *[expr for column in table.columns for expr in (lit(column), count(column))]
        )
        return table.agg(
            count("*").alias("n_rows"), non_null_counts.alias("filled")
        ).withColumn("source", lit(table_name))

    table_names = list(table_names)
    sources.check(table_names)
    return (
        reduce(DataFrame.union, map(count_non_nulls, table_names))
        .select("source", "n_rows", explode("filled").alias("column_name", "n_filled"))
        .select(
            "source",
            "column_name",
            "n_rows",
            (col("n_rows") - col("n_filled")).alias("n_null"),
        )
    )


def audit_foreign_keys(
    sources: Sources, foreign_keys: Mapping[str, str] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the child rows with a null key or with zero, one or multiple parent rows."""

    def select_key_values(qualified_column: str, is_child: bool) -> DataFrame:
        table_name, column = qualified_column.split(".")
        return sources[table_name].select(
            col(column).alias("value"), lit(is_child).alias("is_child")
        )

    has_key = col("value").isNotNull()
    parent_count = col("parents")
    conditions = {
        "n_rows": lit(True),
        "n_null": ~has_key,
        "n_orphan": has_key & (parent_count == 0),
        "n_single": has_key & (parent_count == 1),
        "n_multiple": has_key & (parent_count > 1),
    }
    count_exprs = [
        F.sum(when(condition, col("children"))).alias(name)
        for name, condition in conditions.items()
    ]

    def audit_relationship(child: str, parent: str) -> DataFrame:
        return (
            select_key_values(child, True)
            .union(select_key_values(parent, False))
            .groupBy("value")
            .agg(
                count_if("is_child").alias("children"),
                count_if(~col("is_child")).alias("parents"),
            )
            .agg(lit(child).alias("child"), lit(parent).alias("parent"), *count_exprs)
        )

    return reduce(
        DataFrame.union,
        map(audit_relationship, foreign_keys.keys(), foreign_keys.values()),
    ).fillna(0)


def audit_airport_codes(
    emissions: DataFrame, flight_status: DataFrame, airport_lookup: DataFrame
) -> DataFrame:
    """Count each feed's airport codes by quality category, since invalid codes split or drop routes.

    A code is `missing`, `clean`, `repairable` (by trimming and uppercasing) or otherwise `unlisted`.
    """

    def extract_codes(
        feed_name: str, df: DataFrame, columns: Iterable[str]
    ) -> DataFrame:
        return df.select(
            lit(feed_name).alias("source"), explode(array(*columns)).alias("code")
        )

    all_codes = extract_codes("emissions", emissions, ROUTE_KEYS).union(
        extract_codes("flight_status", flight_status, STATUS_ROUTE_RENAMES)
    )
    normalized_code = upper(trim("code"))
    code_status = (
        when(~holds(normalized_code != ""), "missing")
        .when(isnull("iata"), "unlisted")
        .when(col("code") == col("iata"), "clean")
        .otherwise("repairable")
    )
    return (
        all_codes.groupBy("source", "code")
        .count()
        .join(airport_lookup, normalized_code == col("iata"), "left")
        .groupBy("source", code_status.alias("condition"))
        .agg(count("*").alias("n_spellings"), F.sum("count").alias("n_mentions"))
    )
