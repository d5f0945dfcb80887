from sunward.jobs import feeds
from sunward.sources.tables import AppendTable
from tests.builders import make_estimate, june, message, make_raw_df
from tests.comparison import assert_rows


def test_deduplicates_estimates_across_overlapping_batches(spark, tmp_path):
    clean_table = AppendTable(
        spark, str(tmp_path / "clean"), feeds.CLEAN_ESTIMATES_SCHEMA
    )
    quarantine_table = AppendTable(
        spark, str(tmp_path / "quarantine"), feeds.QUARANTINED_ESTIMATES_SCHEMA
    )
    first_batch = [
        make_estimate(1, 10.0, 100),
        make_estimate(1, 10.0, 100),
        make_estimate(2, None, 0, ("AAA\n", "BBB")),
    ]
    second_batch = [
        make_estimate(3, 0.0, 1),
        make_estimate(4, None, -1),
        make_estimate(5, -0.5, 100),
    ]
    for batch in (first_batch, first_batch + second_batch, second_batch):
        feeds.validate_and_load_estimates(
            make_raw_df(spark, "emissions", batch), clean_table, quarantine_table
        )
    assert_rows(
        clean_table.read().select("estimate_id", "n_copies", "co2_kg_per_seat"),
        [(1, 2, 100.0), (3, 1, 0.0)],
    )
    assert_rows(
        quarantine_table.read().select(
            "estimate_id", "departure_airport", "seats", "outcome"
        ),
        [
            (2, "AAA\n", 0, "bad_airport"),
            (4, "AAA", -1, "bad_seats"),
            (5, "AAA", 100, "bad_tonnes"),
        ],
    )


def test_upsert_overwrites_flight_states_even_with_older_messages(spark, tmp_path):
    states_table = feeds.open_flight_table(
        spark, str(tmp_path), feeds.FLIGHT_STATES_SCHEMA, ids_per_part=10
    )
    boundary_rows = [message(7, -(2**63), "Early"), message(8, 2**63 - 1, "Early")]
    null_key_row = message(4, None, "Early")
    first_batch = [
        message(1, 1, "Early"),
        message(2, 1, "Delayed"),
        message(3, 25, "Early"),
        null_key_row,
        *boundary_rows,
    ]
    second_batch = [
        message(5, 25, None, updated_at=june(1)),
        message(6, 99, "Early"),
        null_key_row,
    ]
    for batch in (first_batch, second_batch):
        feeds.upsert_flight_states(
            states_table, make_raw_df(spark, "flight_status", batch)
        )
    expected = [
        (1, 2),
        (25, 5),
        (99, 6),
        (None, 4),
        (None, 4),
        (-(2**63), 7),
        (2**63 - 1, 8),
    ]
    assert_rows(states_table.read().select("flight_id", "status_id"), expected)
