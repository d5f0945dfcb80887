"""Test physical plan properties that only matter at scale and could otherwise regress unnoticed."""

import re

import pytest
from pyspark.sql.functions import col, desc, lit, rand, when

from sunward.operators.joins import broadcast_if_small, skew_join
from sunward.operators.merge import OnDuplicate, merge
from sunward.operators.ranking import first_per_key, top_per_group
from sunward.plans import travelers
from sunward.plans.datasets import Datasets
from sunward.queries import sources
from sunward.sources.documents import parse_home_documents
from tests.builders import settings
from tests.comparison import data_dir, get_query_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def data(spark):
    return Datasets.open(spark, data_dir("sf0.001"))


def test_refresh_uses_no_python_udfs_and_only_equi_joins(data):
    plan = get_query_plan(data.harmonized_spots_with_attractions)
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)
    assert set(re.findall(r" Exchange (\w+)", plan)) == {"hashpartitioning"}


def test_home_airport_filter_and_column_pruning_apply_to_both_scans(data):
    scans = re.findall(
        r"FileScan.*(?:emissions|flight_status)\.parquet.*",
        get_query_plan(data.flights_from_home),
    )
    assert len(scans) == 2
    for scan in scans:
        assert re.search(r"DataFilters: .*departure\w+#\d+ = (Reused)?Subquery", scan)
        assert "remark" not in scan and "received_at" not in scan


@pytest.mark.parametrize(
    ("dataset", "most"),
    [("harmonized_spots_with_attractions", 29), ("origin_spots", 25)],
)
def test_gold_plans_do_not_exceed_max_shuffle_count(spark, data, dataset, most):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            get_query_plan(getattr(data, dataset)).count("Exchange hashpartitioning")
            <= most
        )


def test_city_filter_is_pushed_down_to_both_hierarchy_scans(data):
    scans = re.findall(
        "FileScan.*",
        get_query_plan(data.zip_codes_in_city.where(col("city_geo_id") == "wanted")),
    )
    assert len(scans) == 2 and all(
        re.search(r"PushedFilters: .*EqualTo\(\w+,wanted\)", scan) for scan in scans
    )


def test_city_lookup_enrichment_does_not_shuffle(spark):
    with settings(spark, NO_BROADCAST_CONF):
        assert "Exchange hashpartitioning" not in get_query_plan(
            sources.lookup_enrich(spark, data_dir("sf0.001"))
        )


def test_home_documents_are_parsed_once(data):
    homes = travelers.get_current_homes(
        travelers.filter_valid_uploads(
            parse_home_documents(data.sources["home_documents"])
        )
    )
    assert get_query_plan(homes).count("from_json") == 1


def test_window_group_limit_is_applied_before_shuffle(data):
    status = data.sources["flight_status"]
    keys = ["flight_id"]
    order_by = [desc("updated_at")]
    for df in (
        first_per_key(status, keys, order_by),
        top_per_group(status, keys, order_by, 10),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
            get_query_plan(df),
        )


@pytest.mark.parametrize("mode", [OnDuplicate.PICK, OnDuplicate.DEDUPE])
def test_merging_small_source_does_not_shuffle_large_target(spark, mode):
    target = spark.range(10**9).withColumn("value", rand())
    source = spark.range(5).withColumn("value", lit(0.0))
    plan_lines = get_query_plan(
        merge(target, source, ["id"], on_duplicate=mode)
    ).splitlines()
    scan_indices = [
        i for i, line in enumerate(plan_lines) if f"Range (0, {10**9}" in line
    ]
    assert scan_indices
    for i in scan_indices:
        consumer = next(
            line for line in reversed(plan_lines[:i]) if "Project" not in line
        )
        assert "BroadcastHashJoin" in consumer


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, max_bytes, join):
    with settings(spark, NO_BROADCAST_CONF):
        assert join in get_query_plan(
            spark.range(1000).join(
                broadcast_if_small(spark.range(100), max_bytes), "id"
            )
        )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_key = when(col("id") % 9 == 0, col("id")).otherwise(0)
    df = spark.range(30_000, numPartitions=8).withColumn("key", skewed_key)
    with settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        joined = (
            skew_join(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .sum("id", "count")
        )
        joined.collect()
        assert "skew=true" in get_query_plan(joined)
