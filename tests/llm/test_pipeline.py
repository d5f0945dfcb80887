import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sunward.llm.token_store import TokenStore
from sunward.operators import joins
from sunward.sources.scratch import materialize
from tests.builders import make_df, settings
from tests.llm.corpora import documents, generate_text

# A synthetic benchmark item.
QUESTION = generate_text(500, 40)


def write_tables(spark, folder, rows):
    documents(spark, rows, "lang string, source string").write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def stored(folder):
    return [
        row
        for file in sorted(folder.rglob("part-*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join_strategy(request, spark, monkeypatch):
    """Run once with broadcast joins, and once with every measured join input treated as too large to broadcast."""
    is_shuffled = request.param == "shuffled"
    if is_shuffled:
        monkeypatch.setattr(
            joins, "_measure", lambda df: (materialize(df), joins.BROADCAST_BYTES + 1)
        )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"} if is_shuffled else {}
    ):
        yield


@pytest.mark.usefixtures("either_join_strategy")
def test_each_stage_drops_only_expected_rows_and_rerun_resumes(
    spark, tmp_path, monkeypatch
):
    sources = ["hot"] * 6 + ["small", None]
    clean_rows = [
        (n, generate_text(n, 80, language), language, sources[n % 8])
        for n, language in enumerate(["ka", "zu", "ру"] * 40)
    ]
    non_alphabetic_rows = [
        (200, None, "ka", "small"),
        (201, "", None, None),
        (202, "12 34", "zu", "small"),
    ]
    duplicate_rows = [
        clean_rows[6],
        (None, *clean_rows[6][1:]),
        (210, *clean_rows[6][1:]),
        (211, f"{clean_rows[7][1]} ka", "zu", "small"),
    ]
    contaminated_rows = [(220, f"{generate_text(220, 80)} {QUESTION}", "ka", "small")]
    input_dir = write_tables(
        spark,
        tmp_path / "data",
        clean_rows + non_alphabetic_rows + duplicate_rows + contaminated_rows,
    )
    result = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out")).collect()

    stage_outputs = [
        stored(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(rows[0]) == spark.read.parquet(f"{input_dir}/documents.parquet").columns
        for rows in stage_outputs
    )
    identified_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        [row["doc_id"] for row in rows] for rows in stage_outputs
    )
    assert len(identified_ids) == len(clean_rows + duplicate_rows + contaminated_rows)
    assert sorted(deduplicated_ids) == [*range(120), 220] and sorted(
        decontaminated_ids
    ) == list(range(120))
    assert sum(doc_id % 8 < 6 for doc_id in mixed_ids) == pytest.approx(60, abs=2)
    assert len(mixed_ids) == pytest.approx(90, abs=2)
    assert [
        row.doc_id for row in sorted(result, key=lambda row: row.position)
    ] == mixed_ids
    assert TokenStore.open(
        spark, f"{tmp_path}/out/token_store/attempt-1"
    ).read().count() == len(mixed_ids)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert sorted(
        corpus_pipeline.run(spark, input_dir, str(tmp_path / "out")).collect()
    ) == sorted(result)


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
