"""Parsers for the JSON sources: home files, which specify a traveler's origin, and the airport list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    raise_error,
    when,
)

from sunward.functions.json import parse_string_fields
from sunward.functions.logic import all_not_null
from sunward.functions.text import decimal_number
from sunward.operators.ranking import last_per_key

HOME_FILE = "home.json"
HOME_FIELDS = ("city", "state", "state_abbreviation", "airport")

AIRPORT_LIST_FILE = "airport_list.json"
# Array index of each field in an airport list record.
AIRPORT_FIELDS = {"city": 1, "country": 2, "iata": 3, "latitude": 5, "longitude": 6}


def parse_home_documents(documents: DataFrame) -> DataFrame:
    """Parse JSON `content`, adding a `status` and the home fields. Invalid documents do not fail the job.

    The status is `malformed` unless the content is exactly one JSON object, `no_airport` if that
    object has no string `airport`, and `ok` otherwise.
    """
    home = col("home")
    status = (
        when(home.isNull(), "malformed")
        .when(home["airport"].isNull(), "no_airport")
        .otherwise("ok")
    )
    # Wrap the parse in a generator so that predicate pushdown does not duplicate it in downstream filters.
    parsed_df = documents.withColumn(
        "home", explode(array(parse_string_fields(col("content"), HOME_FIELDS)))
    )
    return parsed_df.select(*documents.columns, status.alias("status"), "home.*")


def home_airport(home_file: DataFrame) -> DataFrame:
    """Return the `airport` from a home file, or null if it has none.

    Evaluating the result fails if the file contains multiple documents or a malformed one.
    """
    is_invalid = (col("status") == "malformed") & col("content").contains("{")
    error = raise_error(lit("The home file must hold exactly one JSON object."))
    return parse_home_documents(home_file).select(
        when(is_invalid, error).otherwise(col("airport")).alias("airport")
    )


def parse_airport_list(airport_list: DataFrame) -> DataFrame:
    """Parse the airport list into one row (iata, city, country, latitude, longitude) per IATA code.

    The list is a single JSON array of positional records. Codes are not normalized, records without a
    code are dropped, and duplicate codes are resolved by keeping the last record.
    """
    records = from_json("content", "array<array<string>>", {"mode": "FAILFAST"})
    airports_df = (
        airport_list.select(posexplode(records).alias("position", "record"))
        .select(
            "position",
            *[
                get("record", index).alias(name)
                for name, index in AIRPORT_FIELDS.items()
            ],
        )
        .where(all_not_null("iata"))
    )
    coordinates = {
        name: decimal_number(col(name)) for name in ("latitude", "longitude")
    }
    return (
        last_per_key(airports_df, ["iata"], ["position"])
        .drop("position")
        .withColumns(coordinates)
    )
