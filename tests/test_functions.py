import json
from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sunward.functions import geo, text, time
from sunward.functions.json import parse_string_fields
from tests.builders import make_df, june
from tests.comparison import assert_rows

# Synthetic JSON edge cases, including intentionally malformed documents.
JSON_EDGE_CASES = [
    '{"a": "x", "a": "y"}',
    '{"a": "x", "a": 1}',
    '{"a": 404, "b": "404"}',
    '{"a": true, "b": "true"}',
    '{"a": {"c": 1, "c": 2}, "b": ["x"]}',
    '{"A": "x", "nested": {"a": "y"}}',
    '{"\\u0061": "\\u00f3\\n\\"\\\\", "b": ""}',
    '{"a": "ends with:", "b": "_$1"}',
    ' \r\n{\r\n"a" :\t" x " }\r\n',
    '{"a": "x", "b": 1e999}',
    '{"end": true, "error": "x", "items": []}',
    '{"a": "' + "\\n" * 50_000 + '"}',
    "{}",
    '{"a": "x"} x',
    '{"a": "x"}{"a": "y"}',
    '{"a": "x"},{"end": true}',
    '{"a": "x"},{"end": true}]}',
    '{"a": "x"}],"more":[1',
    '{"a": "x"}]',
    '{"a": "x"}}',
    '{"a": "x"},',
    '{"a": "x",}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "x\ty"}',
    '{"a": "\\x"}',
    '{"c": "\\x", "a": "x"}',
    '{"a": "x" /* note */}',
    '{"a": "x"',
    '{"a": "x',
    '{"a": [',
    "{'a': 'x'}",
    '\ufeff{"a": "x"}',
    '[{"a": "x"}]',
    '"a"',
    '""',
    "null",
    "7",
    " ",
    "",
    None,
]


def parse_string_fields_with_python(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(document, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    if not isinstance(value, dict):
        return None
    return tuple(
        value[name] if isinstance(value.get(name), str) else None for name in "ab"
    )


def assert_parsed_like_python(spark, documents):
    parsed_df = make_df(
        spark, "text string", [(document,) for document in documents]
    ).withColumn("fields", parse_string_fields(col("text"), ["a", "b"]))
    for document, fields in parsed_df.collect():
        assert fields == parse_string_fields_with_python(document), document


def test_parser_accepts_only_single_standard_json_object(spark):
    assert_parsed_like_python(spark, JSON_EDGE_CASES)


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('ab"\\_:,{}[]é\n', max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from("abc"), children),
    max_leaves=5,
)


@st.composite
def damaged_objects(draw):
    document = json.dumps(
        draw(st.dictionaries(st.sampled_from("abc"), JSON_VALUES)), ensure_ascii=False
    )
    offset = draw(st.integers(0, len(document)))
    return (
        document[:offset]
        + draw(st.text('"\\{}[],: 1', max_size=1))
        + document[offset + draw(st.integers(0, 1)) :]
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(damaged_objects(), min_size=40, max_size=40))
def test_parser_matches_python_on_fuzzed_json(spark, documents):
    assert_parsed_like_python(spark, documents)


def test_time_arithmetic_ignores_session_timezone_dst(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 250_000)
    timestamps_df = make_df(
        spark,
        "at timestamp_ntz",
        [(dst_gap_time,), (datetime(1969, 12, 31, 23, 59, 59, 500_000),)],
    )
    timestamp_col = col("at")
    for row in timestamps_df.select(
        timestamp_col,
        time.epoch_seconds(timestamp_col).alias("seconds"),
        time.epoch_hours(timestamp_col).alias("hours"),
        time.seconds_between(time.timestamp(datetime(2025, 3, 9)), timestamp_col).alias(
            "elapsed"
        ),
        time.to_utc_ntz(time.from_utc_ntz(timestamp_col)).alias("there_and_back"),
    ).collect():
        since_epoch = row.at - datetime(1970, 1, 1)
        assert (row.seconds, row.hours) == (
            since_epoch // timedelta(seconds=1),
            since_epoch // timedelta(hours=1),
        )
        assert row.elapsed == (row.at - datetime(2025, 3, 9)).total_seconds()
        assert row.there_and_back == row.at


def test_timestamp_literals_and_current_time_are_utc(spark):
    aware_datetime = june(1, 12).replace(tzinfo=timezone(timedelta(hours=2)))
    literal, now = (
        spark.range(1).select(time.timestamp(aware_datetime), time.utc_now()).first()
    )
    assert literal == june(1, 10)
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.decimal_number,
            {
                "-12.5": -12.5,
                ".5": 0.5,
                "7": 7.0,
                "": None,
                "NaN": None,
                "1d": None,
                "0x1p3": None,
            },
        ),
        (text.clean_label, {" Zoo ": "zoo", "\tZoo": "\tzoo", "  ": None, None: None}),
        (text.clean_name, {" CAFÉ   Rio ": "café rio", "a\t\tb": "a\t\tb", "": None}),
        (
            text.fold_name,
            {" Cañón ": "canon", "Can\u0303on": "canon", "Øre": "øre", None: None},
        ),
        (text.words, {"Joe's ZOO & zoo-shop": ["joe's", "zoo", "shop"], " ": []}),
    ],
)
def test_text_cleaning(spark, function, cases):
    input_df = make_df(spark, "text string", [(value,) for value in cases])
    assert_rows(input_df.select("text", function(col("text"))), cases.items())


def test_great_circle_distances(spark):
    pairs = [
        (0.0, 0.0, 0.0, 180.0),
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 10.0, 89.0, -70.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    coordinates_df = make_df(spark, "a double, b double, c double, d double", pairs)
    distances = [
        row[0]
        for row in coordinates_df.select(
            geo.great_circle_km(*map(col, "abcd"))
        ).collect()
    ]
    assert distances == pytest.approx([20015.087, 111.195, 111.195, 0], abs=1e-3)
