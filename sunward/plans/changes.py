"""Reports on how a new data delivery or airport list changes the destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, upper, when

from sunward.functions.logic import holds
from sunward.plans.shortlist import WITH_ATTRACTIONS, Criteria


def diff_spots(
    old_spots: DataFrame, new_spots: DataFrame, criteria: Criteria = WITH_ATTRACTIONS
) -> DataFrame:
    """Compare two `origin_spots` snapshots, labelling each row added, withdrawn or kept, with its shortlist status."""
    join_keys = ["departure_airport", "airport"]
    metrics = struct(
        "punctual_pct", "avg_temperature_air_f", criteria.are_met().alias("shortlisted")
    )
    joined = old_spots.select(*join_keys, metrics.alias("old")).join(
        new_spots.select(*join_keys, metrics.alias("new")), join_keys, "full"
    )
    return joined.select(
        *join_keys,
        when(isnull("old"), "added")
        .when(isnull("new"), "withdrawn")
        .otherwise("kept")
        .alias("change"),
        col("old.punctual_pct").alias("old_punctual_pct"),
        col("new.punctual_pct").alias("new_punctual_pct"),
        col("old.avg_temperature_air_f").alias("old_temperature_f"),
        col("new.avg_temperature_air_f").alias("new_temperature_f"),
        holds(col("old.shortlisted")).alias("was_shortlisted"),
        holds(col("new.shortlisted")).alias("is_shortlisted"),
    )


def compute_release_impact(
    routes: DataFrame,
    destination_cities: DataFrame,
    main_lookup: DataFrame,
    dev_lookup: DataFrame,
) -> DataFrame:
    """Return the destinations that the dev airport list would add, remove or move to another city.

    The lists are compared per airport, so the routes and cities are computed only once.
    """
    combined_lookup = main_lookup.withColumn("branch", lit("main")).unionByName(
        dev_lookup.withColumn("branch", lit("dev"))
    )
    branch_aggs = {
        f"{branch}_{name}": F.max(when(col("branch") == branch, col(name)))
        for branch in ("main", "dev")
        for name in ("geo_id", "city")
    }
    changed_airports = (
        combined_lookup.join(destination_cities, "city")
        .groupBy("iata")
        .agg(*[expr.alias(name) for name, expr in branch_aggs.items()])
        .where(~col("main_geo_id").eqNullSafe(col("dev_geo_id")))
    )
    change_type = (
        when(isnull("main_geo_id"), "added")
        .when(isnull("dev_geo_id"), "removed")
        .otherwise("moved")
    )
    return routes.join(
        changed_airports, upper("arrival_airport") == col("iata")
    ).select(
        "departure_airport",
        col("arrival_airport").alias("airport"),
        change_type.alias("change"),
        *branch_aggs,
    )
