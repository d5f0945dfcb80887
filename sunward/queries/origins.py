"""Destination queries across all departure airports and travelers, rather than a single home airport."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunward.jobs import dry_run_models
from sunward.jobs.backfill import backfill, open_history_table
from sunward.jobs.notification import TRAVELER_OUTBOX_SCHEMA, notify_travelers
from sunward.jobs.responses import RESPONSES_SCHEMA
from sunward.operators.completion import TextModel
from sunward.plans import changes, prompts, shortlist, travelers
from sunward.plans.datasets import Datasets
from sunward.queries.defaults import BACKFILL_START, SECOND_BATCH_START
from sunward.sources.documents import parse_home_documents
from sunward.sources.raw import Sources
from sunward.sources.scratch import new_scratch_path
from sunward.sources.tables import AppendTable, VersionedTable


def _load_current_homes(sources: Sources) -> DataFrame:
    return travelers.get_current_homes(
        travelers.filter_valid_uploads(parse_home_documents(sources["home_documents"]))
    )


def all_origin_spots(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write and return the table of destinations for every origin, with one city per arrival airport."""
    spots_df = Datasets.open(spark, data_dir).origin_spots
    table = VersionedTable(
        spark, table_path or new_scratch_path(spark, "origin-spots"), spots_df.schema
    )
    table.replace(spots_df)
    return table.read()


def destination_backfill(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SECOND_BATCH_START,
    reprocess_from: datetime = BACKFILL_START,
) -> DataFrame:
    """Backfill each origin's daily destination history up to `cutoff`, then again from `reprocess_from` onward."""
    datasets = Datasets.open(spark, data_dir)
    history_table = open_history_table(spark, new_scratch_path(spark, "history"))
    backfill(history_table, datasets, end=cutoff.date())
    backfill(history_table, datasets, start=reprocess_from.date())
    return history_table.read()


def origin_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's ten shortlisted destinations with the lowest CO2 per seat."""
    return shortlist.get_top_destinations(Datasets.open(spark, data_dir).origin_spots)


def recommendation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's top destinations as JSON, with the corresponding text model prompt."""
    return prompts.build_origin_prompts(Datasets.open(spark, data_dir).origin_spots)


def traveler_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traveler's top destinations from the airport in their latest valid home document."""
    datasets = Datasets.open(spark, data_dir)
    return travelers.build_recommendations(
        _load_current_homes(datasets.sources),
        shortlist.get_top_destinations(datasets.origin_spots),
    )


def traveler_outbox(
    spark: SparkSession, data_dir: str, model: TextModel = dry_run_models.pick_first
) -> DataFrame:
    """Write and return each traveler's outbox message, calling the model once per home airport."""
    datasets = Datasets.open(spark, data_dir)
    outbox_table = AppendTable(
        spark, new_scratch_path(spark, "outbox"), TRAVELER_OUTBOX_SCHEMA
    )
    responses_table = AppendTable(
        spark, new_scratch_path(spark, "responses"), RESPONSES_SCHEMA
    )
    notify_travelers(
        _load_current_homes(datasets.sources),
        prompts.build_origin_prompts(datasets.origin_spots),
        outbox_table,
        responses_table,
        1,
        model,
    )
    return outbox_table.read().select(
        "recipient", "home_airport", col("n_options").cast("int"), "kind", "body"
    )


def shortlist_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each route is included in or excluded from its origin's shortlist."""
    datasets = Datasets.open(spark, data_dir)
    return shortlist.compute_drop_reasons(
        datasets.route_figures,
        datasets.airport_lookup,
        datasets.major_us_cities,
        datasets.weather_joined_with_major_cities,
        datasets.destination_cities,
    )


def shortlist_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualifying destinations per origin for 25 combinations of punctuality and temperature thresholds."""
    return shortlist.sweep_thresholds(Datasets.open(spark, data_dir).origin_spots)


def pareto_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each origin's Pareto-optimal destinations by emissions, punctuality and temperature."""
    return shortlist.find_pareto_destinations(
        Datasets.open(spark, data_dir).origin_spots
    )


def spot_change_report(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Diff the destinations and shortlists between the batches received before and after `cutoff`."""
    first_batch, second_batch = Sources(spark, data_dir).split_at(cutoff)
    return changes.diff_spots(
        Datasets(first_batch).origin_spots, Datasets(second_batch).origin_spots
    )


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how promoting the dev branch's airport list would change the destinations."""
    main = Datasets.open(spark, data_dir, "main")
    dev = Datasets.open(spark, data_dir, "dev")
    return changes.compute_release_impact(
        main.routes, main.destination_cities, main.airport_lookup, dev.airport_lookup
    )
