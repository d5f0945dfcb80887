from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from sunward.operators.merge import MergeConflictError, OnDuplicate, merge
from tests.builders import make_df
from tests.comparison import assert_rows


def run_merge(spark, target, source, mode):
    target = make_df(spark, "key string, value int", target)
    source = make_df(spark, "key string, value int, rank int", source)
    return merge(target, source, ["key"], [desc("rank")], mode)


@pytest.mark.parametrize("mode", OnDuplicate)
def test_merge_upserts_including_nulls_and_never_deletes(spark, mode):
    target = [("a", 1), ("b", 2), ("c", 3), (None, 8)]
    source = [("b", 20, 0), ("c", None, 0), ("d", 4, 0), (None, 9, 0), (None, 9, 0)]
    expected = [
        ("a", 1),
        ("b", 20),
        ("c", None),
        ("d", 4),
        (None, 8),
        (None, 9),
        (None, 9),
    ]
    assert_rows(run_merge(spark, target, source, mode), expected)


def test_error_mode_reports_conflicts_only_for_keys_in_target(spark):
    source = [("a", 2, 0), ("a", 2, 1), ("a", 3, 2), ("new", 1, 0), ("new", 2, 1)]
    with pytest.raises(MergeConflictError) as exc_info:
        run_merge(spark, [("a", 0), ("a", 1)], source, OnDuplicate.ERROR)
    assert_rows(exc_info.value.conflicts, [("a", 2, 3, 2)])
    assert_rows(
        run_merge(spark, [("b", 0)], source[3:], OnDuplicate.ERROR),
        [("b", 0), ("new", 1), ("new", 2)],
    )


def test_composite_key_containing_null_never_matches(spark):
    schema = "city string, airport string, value int"
    target = make_df(spark, schema, [("a", None, 1)])
    source = make_df(spark, schema, [("a", None, 2)])
    assert_rows(
        merge(target, source, ["city", "airport"]), [("a", None, 1), ("a", None, 2)]
    )


ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.none() | st.integers(0, 9)),
    max_size=8,
)


@pytest.mark.parametrize("mode", [OnDuplicate.PICK, OnDuplicate.DEDUPE])
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(target=ROWS, source=ROWS)
def test_merge_matches_row_by_row_reference(spark, mode, target, source):
    latest_by_key = {key: value for key, value in source if key is not None}
    if mode is OnDuplicate.PICK:
        target_keys = {key for key, _ in target} - {None}
        expected = [(key, latest_by_key.get(key, value)) for key, value in target]
        expected += [row for row in source if row[0] not in target_keys]
    else:
        expected = [row for row in target if row[0] not in latest_by_key] + list(
            latest_by_key.items()
        )
        expected += [row for row in source if row[0] is None]
    ranked_source = [(*row, rank) for rank, row in enumerate(source)]
    assert Counter(
        map(tuple, run_merge(spark, target, ranked_source, mode).collect())
    ) == Counter(expected)
