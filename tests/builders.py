"""Builders for small test input tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunward.sources.schemas import SCHEMAS


def june(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, microsecond: int = 0
) -> datetime:
    return datetime(2025, 6, day, hour, minute, second, microsecond)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(record.keys() <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame with the schema of the given raw table."""
    return make_df(spark, SCHEMAS[table_name], rows)


def message(
    status_id: int,
    flight_id: int | None,
    label: str | None,
    route: Sequence = ("AAA", "BBB"),
    **overrides,
) -> dict:
    return {
        "status_id": status_id,
        "flight_id": flight_id,
        "departure_iata_airport_code": route[0],
        "arrival_iata_airport_code": route[1],
        "flight_state": "InGate",
        "arrival_actual_ingate_timeliness": label,
        "updated_at": june(10),
        "received_at": june(10),
        **overrides,
    }


def make_estimate(
    estimate_id: int,
    tonnes: float | None,
    seats: int | None,
    route: Sequence = ("AAA", "BBB"),
    **overrides,
) -> dict:
    return {
        "estimate_id": estimate_id,
        "departure_airport": route[0],
        "arrival_airport": route[1],
        "scheduled_departure": june(10),
        "seats": seats,
        "estimated_co2_total_tonnes": tonnes,
        "received_at": june(9),
        **overrides,
    }


def make_forecast(
    postal_code: str | None,
    issue_day: int,
    forecast_day: int,
    temperature: float | None,
) -> tuple:
    """Build a US forecast row issued on `issue_day` for `forecast_day`, both in June."""
    return (
        postal_code,
        "US",
        june(issue_day),
        june(forecast_day).date(),
        temperature,
        None,
        None,
        None,
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session settings inside the block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
