"""Gold layer: the materialized vacation spots table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunward.functions.logic import holds
from sunward.operators.merge import OnDuplicate
from sunward.plans.destinations import largest_city_first
from sunward.plans.shortlist import Criteria
from sunward.sources.tables import VersionedTable
from sunward.vocabulary import ATTRACTION_CATEGORIES, ROUTE_MEASURES, WEATHER_MEASURES

RETENTION_PROPERTY = "retention_days"

# Maps the merge key columns of the harmonized spots to their names in the gold table.
_MERGE_KEYS = {"arrival_city": "city", "arrival_airport": "airport"}


def declare_gold(
    spark: SparkSession,
    path: str,
    with_attractions: bool,
    name: str | None = None,
    retention_days: int = 1,
) -> VersionedTable:
    """Open the gold table at `path`. Enabling `with_attractions` on an existing table adds the count columns."""
    columns = [f"{column} string" for column in _MERGE_KEYS.values()]
    columns += [f"{column} double" for column in (*ROUTE_MEASURES, *WEATHER_MEASURES)]
    if with_attractions:
        columns += [f"{column} bigint" for column in ATTRACTION_CATEGORIES]
    return VersionedTable(
        spark, path, ", ".join(columns), name, {RETENTION_PROPERTY: str(retention_days)}
    )


def refresh(
    gold: VersionedTable,
    spots: DataFrame,
    label: str | None = None,
    on_duplicate: OnDuplicate = OnDuplicate.PICK,
) -> bool:
    """Upsert harmonized spots on (city, airport). Return False if `label` was already committed.

    Routes missing from the source keep their last values. Cities that share a name are all inserted unless
    `on_duplicate` specifies otherwise; later merges update all of them from the largest city with that name.
    """
    return gold.merge(
        spots.withColumnsRenamed(_MERGE_KEYS),
        list(_MERGE_KEYS.values()),
        largest_city_first(),
        on_duplicate,
        label,
    )


def find_stale_rows(
    gold: VersionedTable, spots: DataFrame, criteria: Criteria
) -> DataFrame:
    """Return gold rows with no match in `spots`, flagging those that meet `criteria` as `still_offered`."""
    stale_df = gold.read().join(
        spots.withColumnsRenamed(_MERGE_KEYS), list(_MERGE_KEYS.values()), "left_anti"
    )
    return stale_df.withColumn("still_offered", holds(criteria.are_met()))
