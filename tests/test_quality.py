import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, from_json, inline

from sunward.plans import quality
from sunward.sources.raw import SourceError, Sources
from sunward.sources.schemas import SCHEMAS
from tests.builders import make_arrow_table, make_raw_df
from tests.comparison import assert_rows, data_dir


def test_schema_check_reports_all_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        make_arrow_table("poi_id bigint, poi_name string", []), tmp_path / "poi.parquet"
    )
    with pytest.raises(
        SourceError,
        match="poi has column poi_id as bigint.*poi lacks column category_main",
    ):
        quality.count_nulls(Sources(spark, str(tmp_path)), ["poi"])


@pytest.mark.parametrize(
    ("last_file", "complaint"),
    [
        (
            "poi_id string, poi_name string",
            "poi lacks column category_main in .*part-9",
        ),
        (
            "poi_id string, poi_name int, category_main string",
            "poi has column poi_name as int, not string in .*part-9",
        ),
    ],
)
def test_schema_check_detects_mismatch_in_last_part_file(
    spark, tmp_path, last_file, complaint
):
    (tmp_path / "poi.parquet").mkdir()
    for i, schema in enumerate([SCHEMAS["poi"]] * 9 + [last_file]):
        pq.write_table(
            make_arrow_table(schema, [{"poi_id": "p"}]),
            tmp_path / f"poi.parquet/part-{i}.parquet",
        )
    sources = Sources(spark, str(tmp_path))
    with pytest.raises(SourceError, match=complaint):
        quality.count_nulls(sources, ["poi"])
    assert ("category_main" in sources["poi"].columns) == ("category_main" in last_file)


def test_schema_check_accepts_partition_columns(spark, tmp_path):
    make_raw_df(spark, "poi", [("p", "Park", "Zoo")]).write.partitionBy(
        "category_main"
    ).parquet(f"{tmp_path}/a b%/poi.parquet")
    null_counts = quality.count_nulls(Sources(spark, f"{tmp_path}/a b%"), ["poi"])
    assert_rows(
        null_counts,
        [("poi", column, 1, 0) for column in ("poi_id", "poi_name", "category_main")],
    )


def test_source_falls_back_to_spark_when_arrow_cannot_open_filesystem(spark, tmp_path):
    pq.write_table(
        make_arrow_table("poi_id string", [("p",)]), tmp_path / "poi.parquet"
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.vendor.link./in", tmp_path.as_uri()
    )
    sources = Sources(spark, "viewfs://vendor/in")
    with pytest.warns(UserWarning, match="Arrow cannot open"):
        assert_rows(sources["poi"], [("p",)])
        with pytest.raises(SourceError, match="poi lacks column poi_name"):
            sources.check(["poi"])


def test_missing_column_is_not_read_as_nulls(spark, tmp_path):
    sources = Sources(spark, str(tmp_path))
    pq.write_table(
        make_arrow_table("POI_ID string, extra int", [("p", 1)]),
        tmp_path / "poi.parquet",
    )
    assert sources["poi"].collect()[0].asDict() == {"poi_id": "p"}
    pq.write_table(
        make_arrow_table("poi_name string, poi_id string", []), tmp_path / "poi.parquet"
    )
    assert sources["poi"].columns == ["poi_id", "poi_name"]


def test_count_nulls_ignores_extra_columns_and_blank_strings(spark, tmp_path):
    rows = [(1, "", None), (2, " ", None), (2, None, None)]
    pq.write_table(
        make_arrow_table("extra int, address_id string, poi_id string", rows),
        tmp_path / "poi_addresses.parquet",
    )
    sources = Sources(spark, str(tmp_path), {"poi": make_raw_df(spark, "poi", [])})
    expected = [
        ("poi_addresses", "poi_id", 3, 3),
        ("poi_addresses", "address_id", 3, 1),
    ]
    expected += [
        ("poi", column, 0, 0) for column in ("poi_id", "poi_name", "category_main")
    ]
    assert_rows(quality.count_nulls(sources, ["poi_addresses", "poi"]), expected)


def test_foreign_key_audit_returns_zeros_for_empty_tables(spark):
    sources = Sources(
        spark,
        "unused",
        {name: make_raw_df(spark, name, []) for name in ("poi", "poi_addresses")},
    )
    audit = quality.audit_foreign_keys(sources, {"poi_addresses.poi_id": "poi.poi_id"})
    assert_rows(audit, [("poi_addresses.poi_id", "poi.poi_id", 0, 0, 0, 0, 0)])


def test_preview_contains_complete_rows_from_each_table(spark):
    sources = Sources(
        spark, data_dir("sf0.001"), {"poi": make_raw_df(spark, "poi", [])}
    )
    previews = quality.preview(sources)
    row_counts = {
        row.source: (row.n_rows, len(json.loads(row.preview)))
        for row in previews.collect()
    }
    assert row_counts == {
        name: (0, 0) if name == "poi" else (100, 100) for name in quality.PREVIEW_TABLES
    }
    for name in quality.PREVIEW_TABLES:
        parsed = from_json("preview", f"array<{sources[name].schema.simpleString()}>")
        preview_df = previews.where(col("source") == name).select(inline(parsed))
        assert Counter(preview_df.collect()) <= Counter(sources[name].collect())


@pytest.mark.parametrize("damage", ["missing", "footer", "pages"])
def test_preview_error_names_unreadable_table(spark, tmp_path, damage):
    path = tmp_path / "poi.parquet"
    if damage != "missing":
        pq.write_table(pq.read_table(f"{data_dir('sf0.001')}/poi.parquet"), path)
        # Deliberately corrupt the file by truncating the footer or overwriting pages.
        content = path.read_bytes()
        path.write_bytes(
            content[:-20]
            if damage == "footer"
            else content[:4] + b"\xff" * 500 + content[504:]
        )
    with pytest.raises(SourceError, match="Source poi cannot be read"):
        quality.preview(Sources(spark, str(tmp_path)), ["poi"])
