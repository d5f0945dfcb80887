"""Queries that inspect the raw tables and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunward.plans import airports, flights, quality
from sunward.plans.datasets import Datasets
from sunward.sources.documents import AIRPORT_LIST_FILE, parse_home_documents
from sunward.sources.raw import Sources
from sunward.sources.scratch import materialize, new_scratch_path
from sunward.sources.tables import VersionedTable
from sunward.vocabulary import STATUS_ROUTE_RENAMES


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to 100 rows from each of five provider tables to verify that they are readable."""
    return quality.preview(Sources(spark, data_dir))


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls per column in the nine external tables, failing on a schema mismatch."""
    return quality.count_nulls(Sources(spark, data_dir))


def source_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that joins between the raw tables would drop or duplicate."""
    return quality.audit_foreign_keys(Sources(spark, data_dir))


def airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city for each airport code, read from the staged JSON list."""
    return Datasets(Sources(spark, data_dir).staged()).airport_lookup


def json_document_scan(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Parse travelers' home documents into columns, and also quarantine invalid ones with their raw content."""
    parsed_df = materialize(
        parse_home_documents(Sources(spark, data_dir)["home_documents"])
    )
    quarantine_table = VersionedTable(
        spark,
        quarantine_path or new_scratch_path(spark, "quarantine"),
        parsed_df.schema,
    )
    quarantine_table.replace(parsed_df.where(col("status") != "ok"))
    return parsed_df.drop("content")


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each status message with its departure and arrival city."""
    datasets = Datasets.open(spark, data_dir)
    return flights.with_cities(
        datasets.sources["flight_status"].select("status_id", *STATUS_ROUTE_RENAMES),
        datasets.airport_lookup,
    )


def udf_vectorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the arrival city to each emission estimate using a vectorized UDF that reads the airport list."""
    sources = Sources(spark, data_dir).staged()
    estimates_df = sources["emissions"].select("estimate_id", "arrival_airport")
    airport_list_path = f"{sources.stage_dir}/main/{AIRPORT_LIST_FILE}"
    return airports.with_city_from_file(
        estimates_df, "arrival_airport", "arrival_city", airport_list_path
    )


def airport_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often airport codes are missing, malformed or unknown in each flight feed."""
    datasets = Datasets.open(spark, data_dir)
    return quality.audit_airport_codes(
        datasets.sources["emissions"],
        datasets.sources["flight_status"],
        datasets.airport_lookup,
    )
