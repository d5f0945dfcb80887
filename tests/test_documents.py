import json

import pytest
from pyspark.sql.functions import upper

from sunward.operators.joins import look_up
from sunward.plans.airports import with_city_from_file
from sunward.plans.datasets import Datasets
from sunward.queries.sources import json_document_scan
from sunward.sources.documents import parse_airport_list, parse_home_documents
from sunward.sources.raw import Sources
from tests.builders import make_estimate, make_df, message, make_raw_df, settings
from tests.comparison import assert_rows, data_dir

AIRPORT_LIST_JSON = json.dumps(
    [
        ["First", "Old", "X", "AAA", "", "1.5", "2.5"],
        ["Second", "Néw", "Y", "AAA"],
        ["Lower", "Low", "X", "bbb", "", "", None],
        ["Named", "Gone", "X", "CCC"],
        ["Unnamed", None, "X", "CCC", "", "-3", "4"],
        ["Blank", "Nowhere", "X", ""],
        ["No code", "Lost", "X", None],
        ["Short", "Lost"],
        [],
    ],
    indent=2,
)


def test_airport_list_keeps_entire_last_record_per_code(spark):
    assert_rows(
        parse_airport_list(
            make_df(spark, "content string", [(AIRPORT_LIST_JSON,)])
        ).select("iata", "city", "country", "latitude", "longitude"),
        [
            ("AAA", "Néw", "Y", None, None),
            ("bbb", "Low", "X", None, None),
            ("CCC", None, "X", -3.0, 4.0),
            ("", "Nowhere", "X", None, None),
        ],
    )


def test_malformed_airport_list_raises_instead_of_dropping_cities(spark):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        parse_airport_list(
            make_df(spark, "content string", [(AIRPORT_LIST_JSON[:-9],)])
        ).collect()


@pytest.mark.parametrize("batch_size", ["1", "1000"])
@pytest.mark.parametrize("listed", [AIRPORT_LIST_JSON, "[]"], ids=["filled", "empty"])
def test_python_lookup_matches_join(spark, tmp_path, listed, batch_size):
    (tmp_path / "list.json").write_text(listed)
    cities = {
        "aaa": "Néw",
        "bbb": None,
        "CCC": None,
        " AAA": None,
        "": "Nowhere",
        "ZZZ": None,
        None: None,
    }
    expected = [
        (code, city if listed != "[]" else None) for code, city in cities.items()
    ]
    codes_df = make_df(spark, "code string", [(code,) for code in cities]).coalesce(1)
    lookup_df = parse_airport_list(
        make_df(spark, "content string", [(listed,)])
    ).select("iata", "city")
    assert_rows(look_up(codes_df, upper("code"), lookup_df, "city"), expected)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        assert_rows(
            with_city_from_file(codes_df, "code", "city", str(tmp_path / "list.json")),
            expected,
        )


def test_home_documents_are_assigned_parse_status(spark):
    # Synthetic uploads, some intentionally invalid.
    cases = {
        '{"airport": " sfo", "city": 5}': ("ok", None, " sfo"),
        '{"Airport": "SFO", "city": "Avon"}': ("no_airport", "Avon", None),
        '{"airport": "SFO", "city": "Av': ("malformed", None, None),
        None: ("malformed", None, None),
    }
    parsed_df = parse_home_documents(
        make_df(spark, "content string", [(content,) for content in cases])
    )
    assert_rows(parsed_df.select("status", "city", "airport"), cases.values())


def test_invalid_documents_are_quarantined_with_raw_content(spark, tmp_path):
    source_dir = data_dir("sf0.001")
    invalid_df = json_document_scan(spark, source_dir, str(tmp_path)).where(
        "status <> 'ok'"
    )
    expected_df = Sources(spark, source_dir)["home_documents"].join(
        invalid_df, "file_id", "left_semi"
    )
    assert not expected_df.isEmpty()
    quarantined_df = spark.read.parquet(f"{tmp_path}/*").select("file_id", "content")
    assert_rows(quarantined_df, expected_df.select("file_id", "content").collect())


@pytest.fixture
def routes_from(spark, tmp_path):
    def build_routes(home_json):
        (tmp_path / "main").mkdir()
        (tmp_path / "main/home.json").write_text(home_json)
        (tmp_path / "main/airport_list.json").write_text(AIRPORT_LIST_JSON)
        routes = [("SFO", "aaa"), ("SFO", "ZZZ"), ("sfo", "AAA"), ("SFO", None)]
        tables = {
            "emissions": make_raw_df(
                spark,
                "emissions",
                [
                    make_estimate(1, 10.0, 100, route)
                    for route in [*routes, ("SFO", "CCC")]
                ],
            ),
            "flight_status": make_raw_df(
                spark,
                "flight_status",
                [message(1, 1, "Early", route) for route in routes],
            ),
        }
        return Datasets(
            Sources(spark, "unused", tables, str(tmp_path))
        ).flights_from_home

    return build_routes


def test_routes_are_filtered_by_home_airport(routes_from):
    assert_rows(
        routes_from('{\n  "airport": "SFO"\n}\n'),
        [("SFO", "aaa", "Néw", 100.0, 100.0), ("SFO", "ZZZ", None, 100.0, 100.0)],
    )


@pytest.mark.parametrize("home_file", ["", "[]", '{"city": "Avon"}', '{"airport": 7}'])
def test_home_file_without_airport_returns_no_routes(routes_from, home_file):
    assert_rows(routes_from(home_file), [])


@pytest.mark.parametrize(
    "home_file", ['{"airport": "SFO"}\n{"airport": "AAA"}', '[{"airport": "SFO"}, {}]']
)
def test_home_file_with_multiple_documents_raises(routes_from, home_file):
    with pytest.raises(Exception, match="exactly one JSON object"):
        routes_from(home_file).collect()
