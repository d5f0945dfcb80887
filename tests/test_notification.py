"""Test prompts, model calls and notifications. All models, recipients and responses are fakes."""

import json
import uuid

import pytest

from sunward.jobs import dry_run_models
from sunward.jobs.notification import (
    OUTBOX_SCHEMA,
    TRAVELER_OUTBOX_SCHEMA,
    notify,
    notify_travelers,
    generate_vacation_plan,
)
from sunward.jobs.responses import RESPONSES_SCHEMA, complete_and_store
from sunward.operators.completion import (
    MODEL_SETTING,
    ModelUnavailable,
    configured_model,
    no_model,
)
from sunward.plans import prompts
from sunward.plans.shortlist import (
    WITH_ATTRACTIONS,
    WITHOUT_ATTRACTIONS,
    Criteria,
    shortlist,
)
from sunward.queries import gold, origins
from sunward.queries.expected import build_expected_sql
from sunward.sources.tables import AppendTable
from tests.builders import make_df, settings
from tests.comparison import assert_rows, data_dir, connect_duckdb

SPOTS_SCHEMA = """
    city string, airport string, co2_emissions_kg_per_person double, punctual_pct double, avg_temperature_air_f double,
    aquarium_cnt bigint, zoo_cnt bigint, korean_restaurant_cnt bigint"""
SUBJECTS = {
    "no_results": "New data successfully processed: No suitable vacation spots found.",
    "recommendation": "New data successfully processed: The perfect place for your summer vacation has been found.",
    "model_unavailable": "New data successfully processed: LLM function inaccessible.",
}
UNSATISFIABLE_CRITERIA = Criteria(min_punctual_pct=101)


@pytest.fixture
def spots(spark):
    boundary_rows = [
        (f"City {i}", f"A{i}", 100.0 - i, 50.0, 70.0, 0, 1, 1) for i in range(11)
    ]
    other_rows = [
        ("Not upgraded", "B", 1.0, 90.0, 80.0, None, None, None),
        ("Unpunctual", "C", 1.0, 49.999, 80.0, 1, 1, 1),
        ("No forecast", "D", 1.0, 90.0, None, 1, 1, 1),
    ]
    return make_df(spark, SPOTS_SCHEMA, boundary_rows + other_rows)


@pytest.fixture
def recorded(tmp_path):
    """Return a wrapper that logs model calls and a log reader. Uses files because calls run in other processes."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def record_calls(model):
        def wrapper(prompt):
            (calls_dir / uuid.uuid4().hex).write_text(prompt)
            return model(prompt)

        return wrapper

    return record_calls, lambda: sorted(
        file.read_text() for file in calls_dir.iterdir()
    )


def test_payload_contains_full_shortlist_and_omits_null_fields(spots):
    [row] = prompts.build_shortlist_prompt(
        shortlist(spots, WITHOUT_ATTRACTIONS)
    ).collect()
    options = json.loads(row.options)
    assert row.n_options == len(options) == 12
    assert options[-1]["city"] == "Not upgraded" and "zoo_cnt" not in options[-1]
    assert row.prompt == f"{prompts.INSTRUCTION}\n\n{row.options}"


def test_shortlist_json_contains_every_shortlisted_row(spark):
    expected = connect_duckdb(data_dir("sf0.01")).sql(build_expected_sql("shortlist"))
    [row] = gold.shortlist_json(spark, data_dir("sf0.01")).collect()
    options = json.loads(row.options)
    assert row.n_options == len(options) > 10 and row.prompt.endswith(row.options)
    schema = ", ".join(
        f"{name} {'string' if name in ('city', 'airport') else 'double'}"
        for name in expected.columns
    )
    assert_rows(make_df(spark, schema, options), expected.fetchall())


def test_empty_shortlist_produces_empty_json_array(spots):
    assert_rows(
        prompts.build_shortlist_prompt(shortlist(spots, UNSATISFIABLE_CRITERIA)).drop(
            "prompt"
        ),
        [(0, "[]")],
    )


def test_origin_prompts_list_top_destinations_in_order(spark):
    input_dir = data_dir("sf0.01")
    conn = connect_duckdb(input_dir)
    top_destinations = conn.sql(
        f"{build_expected_sql('origin_top_destinations')} ORDER BY position"
    )
    expected = {
        row[0]: []
        for row in conn.sql(build_expected_sql("all_origin_spots")).fetchall()
    }
    for row in top_destinations.fetchall():
        expected[row[0]].append(dict(zip(top_destinations.columns, row)))
    actual = origins.recommendation_prompts(spark, input_dir).collect()
    assert sorted(row.departure_airport for row in actual) == sorted(expected)
    assert {0, 10} <= {row.n_options for row in actual}
    for row in actual:
        options = expected[row.departure_airport]
        assert json.loads(row.options) == [pytest.approx(option) for option in options]
        assert (row.n_options, row.airports) == (
            len(options),
            ",".join(option["airport"] for option in options),
        )
        assert row.prompt == f"{prompts.INSTRUCTION}\n\n{row.options}"


def test_dry_runs_write_every_message_kind(spark):
    input_dir = data_dir("sf0.01")
    n_options = len(
        connect_duckdb(input_dir).sql(build_expected_sql("shortlist")).fetchall()
    )
    outbox = gold.notification_outbox(spark, input_dir)
    assert_rows(
        outbox.select("run_id", "kind", "n_options"),
        [
            (1, "recommendation", n_options),
            (2, "model_unavailable", n_options),
            (3, "no_results", 0),
            (3, "recommendation", 0),
            (4, "no_results", 0),
            (4, "model_unavailable", 0),
        ],
    )
    for row in outbox.collect():
        assert row.subject == SUBJECTS[row.kind] and row.body
        assert (row.body == f"options: {row.n_options}") == (
            row.kind == "recommendation"
        )


def test_notify_is_idempotent_per_run_and_recipient(spark, tmp_path, spots, recorded):
    record_calls, get_calls = recorded
    outbox = AppendTable(spark, str(tmp_path / "outbox"), OUTBOX_SCHEMA)
    recipients = ["a@mail.example", "a@mail.example", "b@mail.example"]
    model = record_calls(dry_run_models.count_options)
    written = [
        notify(spots, outbox, 1, recipient, model, UNSATISFIABLE_CRITERIA)
        for recipient in recipients
    ]
    assert written == [True, False, True]
    assert (outbox.read().count(), len(get_calls())) == (4, 2)


def test_stop_when_empty_skips_model_call(spark, tmp_path, spots):
    outbox = AppendTable(spark, str(tmp_path), OUTBOX_SCHEMA)
    notify(
        spots,
        outbox,
        1,
        "a@mail.example",
        lambda prompt: 1 / 0,
        UNSATISFIABLE_CRITERIA,
        stop_when_empty=True,
    )
    assert_rows(outbox.read().select("kind"), [("no_results",)])


def test_unexpected_model_error_fails_run_without_writing_messages(
    spark, tmp_path, spots
):
    outbox = AppendTable(spark, str(tmp_path), OUTBOX_SCHEMA)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        notify(
            spots,
            outbox,
            1,
            "a@mail.example",
            lambda prompt: 1 / 0,
            UNSATISFIABLE_CRITERIA,
        )
    assert_rows(outbox.read(), [])


def test_responses_are_cached_and_retrying_unavailable_is_opt_in(
    spark, tmp_path, recorded
):
    def uppercase_or_fail_if_long(prompt):
        if len(prompt) > 3:
            raise ModelUnavailable
        return prompt.upper()

    record_calls, get_calls = recorded
    responses = AppendTable(spark, str(tmp_path / "responses"), RESPONSES_SCHEMA)
    prompts_df = make_df(
        spark, "prompt string", [("a",), ("a",), ("",), ("long",), (None,)]
    )
    completed_rows = [
        ("a", "ok", "A"),
        ("a", "ok", "A"),
        ("", "ok", ""),
        (None, "no_prompt", None),
    ]
    for _ in range(2):
        actual = complete_and_store(
            prompts_df,
            record_calls(uppercase_or_fail_if_long),
            responses,
            instalments=2,
            calls_per_task=2,
        )
        assert_rows(
            actual,
            [*completed_rows, ("long", "model_unavailable", "No answer is available.")],
        )
        assert get_calls() == ["", "a", "long"]
    retried = complete_and_store(
        prompts_df, record_calls(str.upper), responses, retry_unavailable=True
    )
    assert_rows(retried, [*completed_rows, ("long", "ok", "LONG")])
    assert get_calls() == ["", "a", "long", "long"]


def test_travelers_with_same_home_airport_share_one_model_call(
    spark, tmp_path, recorded
):
    def fail_for_origin_b(prompt):
        if prompt == "from B":
            raise ModelUnavailable
        return f"answer {prompt}"

    record_calls, get_calls = recorded
    home_airports = make_df(
        spark, "recipient string, home_airport string", zip("12345", "AABCa")
    )
    prompt_rows = [
        ("A", 2, "from A"),
        ("B", 1, "from B"),
        ("C", 0, "from C"),
        ("D", 1, "from D"),
    ]
    origin_prompts = make_df(
        spark, "departure_airport string, n_options int, prompt string", prompt_rows
    )
    outbox = AppendTable(spark, str(tmp_path / "outbox"), TRAVELER_OUTBOX_SCHEMA)
    responses = AppendTable(spark, str(tmp_path / "responses"), RESPONSES_SCHEMA)
    for _ in range(2):
        notify_travelers(
            home_airports,
            origin_prompts,
            outbox,
            responses,
            1,
            record_calls(fail_for_origin_b),
        )
    expected_kinds = [
        "recommendation",
        "recommendation",
        "model_unavailable",
        "no_results",
        "no_results",
    ]
    assert_rows(outbox.read().select("recipient", "kind"), zip("12345", expected_kinds))
    assert get_calls() == ["from A", "from B"]


def test_vacation_plan_uses_configured_model(spark, spots):
    assert configured_model(spark) is no_model
    with settings(spark, {MODEL_SETTING: "sunward.jobs.dry_run_models:pick_first"}):
        [row] = generate_vacation_plan(
            spots, configured_model(spark), WITH_ATTRACTIONS
        ).collect()
    assert (row.status, row.plan) == (
        "ok",
        f"Go to {prompts.parse_prompt_options(row.prompt)[0]['city']}",
    )
