"""Gold table lifecycle: initial load, refresh, schema upgrade, shortlist and notifications."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from sunward.jobs import dry_run_models
from sunward.jobs.deployment import (
    Deployment,
    Environment,
    open_gold_table,
    trial_environment,
)
from sunward.jobs.gold import refresh, find_stale_rows
from sunward.jobs.notification import OUTBOX_SCHEMA, notify
from sunward.operators.completion import no_model
from sunward.plans import shortlist as shortlists
from sunward.plans.datasets import Datasets
from sunward.plans.destinations import with_attractions
from sunward.plans.prompts import build_shortlist_prompt
from sunward.queries.defaults import RECIPIENT, SECOND_BATCH_START
from sunward.sources.raw import Sources
from sunward.sources.scratch import materialize, new_scratch_path
from sunward.sources.tables import AppendTable, VersionedTable


def _run_initial_load(
    spark: SparkSession, environment: Environment, spots_df: DataFrame
) -> VersionedTable:
    """Create an environment's gold table, without attraction counts, and merge the spots into it."""
    gold_table = open_gold_table(spark, replace(environment, with_attractions=False))
    refresh(gold_table, spots_df)
    return gold_table


def vacation_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after its initial load from the raw tables and staged JSON files."""
    datasets = Datasets(Sources(spark, data_dir).staged())
    with trial_environment(spark, "prod") as prod:
        return _run_initial_load(spark, prod, datasets.harmonized_spots).read()


def vacation_spots_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Return the gold table after loading data received before `cutoff` and refreshing with the rest."""
    first_batch, second_batch = Datasets.open(spark, data_dir).split_at(cutoff)
    with trial_environment(spark, "prod") as prod:
        gold_table = _run_initial_load(spark, prod, first_batch.harmonized_spots)
        refresh(gold_table, second_batch.harmonized_spots)
        return gold_table.read()


def stale_gold_rows(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Return gold rows left stale by a refresh with data from `cutoff` onward, since the merge never deletes."""
    first_batch, second_batch = Datasets.open(spark, data_dir).split_at(cutoff)
    updates_df = materialize(second_batch.harmonized_spots)
    with trial_environment(spark, "prod") as prod:
        gold_table = _run_initial_load(spark, prod, first_batch.harmonized_spots)
        refresh(gold_table, updates_df)
        return find_stale_rows(gold_table, updates_df, shortlists.WITHOUT_ATTRACTIONS)


def vacation_spots_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the attraction count columns to a populated gold table, refresh it and return its rows."""
    datasets = Datasets.open(spark, data_dir)
    spots_df = materialize(datasets.harmonized_spots)
    with trial_environment(spark, "prod") as prod:
        _run_initial_load(spark, prod, spots_df)
        deployment = Deployment(spark, prod)
        deployment.publish_silver(datasets.sources, ["major_us_cities", "attractions"])
        refresh(
            deployment.vacation_spots,
            with_attractions(spots_df, deployment.view("attractions")),
        )
        return deployment.vacation_spots.read()


def shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows that meet the punctuality and temperature thresholds."""
    return shortlists.shortlist(
        vacation_spots(spark, data_dir), shortlists.WITHOUT_ATTRACTIONS
    )


def shortlist_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upgraded gold rows that meet the punctuality, temperature and attraction criteria."""
    return shortlists.shortlist(
        vacation_spots_upgrade(spark, data_dir), shortlists.WITH_ATTRACTIONS
    )


def shortlist_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full shortlist as JSON, with the corresponding text model prompt."""
    return build_shortlist_prompt(shortlist(spark, data_dir))


def notification_outbox(
    spark: SparkSession, data_dir: str, recipient: str = RECIPIENT
) -> DataFrame:
    """Return the outbox after four dry runs: non-empty and empty shortlist, with the model available and unavailable."""
    spots_df = vacation_spots(spark, data_dir)
    outbox_table = AppendTable(spark, new_scratch_path(spark, "outbox"), OUTBOX_SCHEMA)
    default_criteria = shortlists.WITHOUT_ATTRACTIONS
    unsatisfiable_criteria = replace(default_criteria, min_punctual_pct=101)
    cases = product(
        (default_criteria, unsatisfiable_criteria),
        (dry_run_models.count_options, no_model),
    )
    for run_id, (criteria, model) in enumerate(cases, start=1):
        notify(spots_df, outbox_table, run_id, recipient, model, criteria)
    return outbox_table.read()
