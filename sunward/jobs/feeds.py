"""Load batches from the flight status and emissions feeds into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, lit, pmod, when, xxhash64

from sunward.functions.logic import holds
from sunward.functions.measures import co2_kg_per_seat
from sunward.functions.parts import IDS_PER_PARTITION, id_partition
from sunward.operators.merge import OnDuplicate
from sunward.plans.flights import ESTIMATE_ORDER, MESSAGE_ORDER
from sunward.sources.schemas import SCHEMAS
from sunward.sources.tables import AppendTable, PartitionedTable, VersionedTable
from sunward.vocabulary import ROUTE_KEYS

FLIGHT_STATES_SCHEMA = """
    flight_id bigint, status_id bigint, flight_state string, arrival_delay_minutes int,
    arrival_actual_ingate_timeliness string, updated_at timestamp_ntz"""
FLIGHT_ESTIMATES_SCHEMA = """
    flight_id bigint, estimate_id bigint, seats bigint, estimated_co2_total_tonnes double, received_at timestamp_ntz"""
CLEAN_ESTIMATES_SCHEMA = (
    f"{SCHEMAS['emissions']}, n_copies bigint, co2_kg_per_seat double"
)
QUARANTINED_ESTIMATES_SCHEMA = (
    f"{SCHEMAS['emissions']}, n_copies bigint, outcome string"
)

ACCEPTED = "accepted"

_AIRPORT_CODE_PATTERN = r"\A[A-Z]{3}\z"
_SAMPLE_RESOLUTION = 1_000_000


def open_flight_table(
    spark: SparkSession,
    path: str,
    schema: str,
    name: str | None = None,
    ids_per_part: int = IDS_PER_PARTITION,
) -> PartitionedTable:
    """Open a table keyed by `flight_id` and partitioned by `id_partition`. Pass `name` to query it from SQL."""
    return PartitionedTable(
        spark, path, schema, id_partition("flight_id", ids_per_part), name
    )


def _upsert_latest(
    table: VersionedTable,
    batch_df: DataFrame,
    order_by: Sequence[str],
    on_duplicate: OnDuplicate,
    label: str | None,
) -> bool:
    latest_first = [desc(name) for name in order_by]
    return table.merge(
        batch_df, ["flight_id"], latest_first, on_duplicate, label, store_source=False
    )


def upsert_flight_states(
    states: VersionedTable, batch_df: DataFrame, label: str | None = None
) -> bool:
    """Upsert the latest status message per flight in the batch. Messages without a flight id are inserted."""
    return _upsert_latest(states, batch_df, MESSAGE_ORDER, OnDuplicate.DEDUPE, label)


def upsert_flight_estimates(
    estimates: VersionedTable,
    batch_df: DataFrame,
    on_duplicate: OnDuplicate = OnDuplicate.PICK,
    label: str | None = None,
) -> bool:
    """Update existing flights with their latest estimate in the batch, and insert the estimates for new flights."""
    return _upsert_latest(estimates, batch_df, ESTIMATE_ORDER, on_duplicate, label)


def validate_and_load_estimates(
    emissions: DataFrame, clean_table: AppendTable, quarantine_table: AppendTable
) -> None:
    """Deduplicate estimates, append valid ones to `clean_table` and quarantine the rest with their first failed check.

    Existing estimates are skipped, so the load is idempotent and batches may overlap.
    `n_copies` is the number of occurrences in the first batch that contained the estimate.
    """
    is_valid_departure, is_valid_arrival = (
        col(name).rlike(_AIRPORT_CODE_PATTERN) for name in ROUTE_KEYS
    )
    validation_rules = {
        "bad_airport": is_valid_departure & is_valid_arrival,
        "bad_seats": col("seats") > 0,
        "bad_tonnes": col("estimated_co2_total_tonnes") >= 0,
    }
    failure_reasons = [
        when(~holds(rule), reason) for reason, rule in validation_rules.items()
    ]
    validated_df = (
        emissions.groupBy(*emissions.columns)
        .agg(count("*").alias("n_copies"))
        .withColumns(
            {
                "outcome": coalesce(*failure_reasons, lit(ACCEPTED)),
                "co2_kg_per_seat": co2_kg_per_seat(),
            }
        )
    )
    is_accepted = col("outcome") == ACCEPTED
    for table, condition in (
        (clean_table, is_accepted),
        (quarantine_table, ~is_accepted),
    ):
        table.append(
            validated_df.where(condition).join(table.read(), "estimate_id", "left_anti")
        )


def sample_flights(feed: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample a `fraction` of the flights and return all of their rows.

    Sampling hashes only the flight id and the seed, so it is deterministic across feeds and runs.
    """
    hash_bucket = pmod(xxhash64("flight_id", lit(seed)), lit(_SAMPLE_RESOLUTION))
    return feed.where(
        col("flight_id").isNotNull() & (hash_bucket < fraction * _SAMPLE_RESOLUTION)
    )
