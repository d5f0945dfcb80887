"""Queries that load large tables from the flight feeds."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from sunward.jobs import feeds
from sunward.jobs.deployment import trial_environment
from sunward.operators.merge import (
    MergeConflictError,
    OnDuplicate,
    find_merge_conflicts,
)
from sunward.queries.defaults import SECOND_BATCH_START
from sunward.sources.raw import Sources
from sunward.sources.schemas import SCHEMAS
from sunward.sources.scratch import new_scratch_path
from sunward.sources.tables import AppendTable, PartitionedTable, VersionedTable
from sunward.vocabulary import ROUTE_KEYS


def _split_feed_into_batches(
    spark: SparkSession, data_dir: str, feed: str, cutoff: datetime
) -> list[DataFrame]:
    return [batch[feed] for batch in Sources(spark, data_dir).split_at(cutoff)]


def table_create_or_alter(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Load an estimates table in two batches, adding two columns in between without rewriting existing rows."""
    first_batch_df, second_batch_df = _split_feed_into_batches(
        spark, data_dir, "emissions", cutoff
    )
    initial_schema = first_batch_df.select(
        "estimate_id", *ROUTE_KEYS, "seats", "estimated_co2_total_tonnes"
    ).schema
    evolved_schema = first_batch_df.select(
        *initial_schema.names, "aircraft_type", "distance_km"
    ).schema
    with trial_environment(spark, "prod") as prod:
        prod.declare_database(spark, "bronze")
        path, name = prod.table("bronze", "estimates").values()
        AppendTable(spark, path, initial_schema, name).append(first_batch_df)
        # Redeploying between loads declares the same schema, which is a no-op.
        AppendTable(spark, path, initial_schema, name)
        evolved_table = AppendTable(spark, path, evolved_schema, name)
        evolved_table.append(second_batch_df)
        return evolved_table.read()


@contextmanager
def _temporary_flight_table(
    spark: SparkSession, name: str, schema: str
) -> Iterator[PartitionedTable]:
    with trial_environment(spark, "prod") as prod:
        prod.declare_database(spark, "silver")
        yield feeds.open_flight_table(
            spark, schema=schema, **prod.table("silver", name)
        )


def merge_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Upsert two batches of status messages and return the current state of each flight."""
    with _temporary_flight_table(
        spark, "flight_states", feeds.FLIGHT_STATES_SCHEMA
    ) as states_table:
        for batch_df in _split_feed_into_batches(
            spark, data_dir, "flight_status", cutoff
        ):
            feeds.upsert_flight_states(states_table, batch_df)
        return states_table.read()


def merge_duplicate_keys(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Upsert two batches that may contain duplicate flight keys and return the flight estimates table."""
    with _temporary_flight_table(
        spark, "flight_estimates", feeds.FLIGHT_ESTIMATES_SCHEMA
    ) as estimates_table:
        for batch_df in _split_feed_into_batches(spark, data_dir, "emissions", cutoff):
            feeds.upsert_flight_estimates(estimates_table, batch_df)
        return estimates_table.read()


def merge_conflict_report(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Return the conflicting flights that fail a strict merge of the second batch, or no rows if it succeeds."""
    first_batch_df, second_batch_df = _split_feed_into_batches(
        spark, data_dir, "emissions", cutoff
    )
    with _temporary_flight_table(
        spark, "flight_estimates", feeds.FLIGHT_ESTIMATES_SCHEMA
    ) as estimates_table:
        feeds.upsert_flight_estimates(estimates_table, first_batch_df)
        try:
            feeds.upsert_flight_estimates(
                estimates_table, second_batch_df, OnDuplicate.ERROR
            )
        except MergeConflictError as error:
            return error.conflicts
        return find_merge_conflicts(
            estimates_table.read(), second_batch_df.where(lit(False)), ["flight_id"]
        )


def emissions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the emissions feed into clean and quarantine tables and return each estimate's validation outcome."""
    clean_table = AppendTable(
        spark, new_scratch_path(spark, "clean"), feeds.CLEAN_ESTIMATES_SCHEMA
    )
    quarantine_table = AppendTable(
        spark, new_scratch_path(spark, "quarantine"), feeds.QUARANTINED_ESTIMATES_SCHEMA
    )
    feeds.validate_and_load_estimates(
        Sources(spark, data_dir)["emissions"], clean_table, quarantine_table
    )
    accepted_df = clean_table.read().withColumn("outcome", lit(feeds.ACCEPTED))
    loaded_df = accepted_df.unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return loaded_df.select("estimate_id", "outcome", "n_copies", "co2_kg_per_seat")


def dev_flight_sample(
    spark: SparkSession, data_dir: str, dev_dir: str | None = None
) -> DataFrame:
    """Write the same 10% sample of flights from both feeds to dev tables and return row counts per flight."""
    sources, dev_dir = Sources(spark, data_dir), dev_dir or new_scratch_path(
        spark, "dev"
    )
    count_aliases = {"flight_status": "n_status_rows", "emissions": "n_estimate_rows"}

    def write_sample(feed: str) -> DataFrame:
        table = VersionedTable(spark, f"{dev_dir}/{feed}", SCHEMAS[feed])
        table.replace(feeds.sample_flights(sources[feed]))
        return table.read().select("flight_id", lit(feed).alias("feed"))

    count_exprs = [
        count_if(col("feed") == feed).alias(name)
        for feed, name in count_aliases.items()
    ]
    return (
        write_sample("flight_status")
        .union(write_sample("emissions"))
        .groupBy("flight_id")
        .agg(*count_exprs)
    )
