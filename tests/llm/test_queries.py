"""Validate the built-in reports on the sample corpus against SQL, brute-force references and held-out labels."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sunward.llm import cli, queries
from sunward.llm.chat import audit_windows
from sunward.llm.tokenizer import read_tokenizer
from sunward.queries.expected import build_expected_sql
from tests.comparison import assert_matches_sql, assert_rows, data_dir
from tests.llm import plain

SQL_DIR = Path(queries.__file__).with_name("sql")


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def table(sample):
    def read_rows(name, *columns):
        return list(
            zip(
                *pq.read_table(f"{sample}/{name}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture(scope="module")
def texts(table):
    return sorted(table("documents", "doc_id", "text"))


@pytest.mark.parametrize("name", sorted(file.stem for file in SQL_DIR.glob("*.sql")))
def test_report_matches_reference_sql(spark, sample, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample), build_expected_sql(name, SQL_DIR), sample
    )


@pytest.mark.parametrize(
    ("query", "rules"),
    [(queries.personal_data, plain.PII_RULES), (queries.secrets, plain.SECRET_RULES)],
)
def test_span_reports_include_rule_spans_and_do_not_flag_clean_documents(
    spark, sample, texts, query, rules
):
    for row, (doc_id, text) in zip(
        sorted(query(spark, sample).collect()), texts, strict=True
    ):
        assert row[: len(rules) + 2] == (doc_id, *plain.build_span_report(text, rules))
        assert {
            ":".join(map(str, span)) for span in plain.rule_spans(text, rules)
        } <= set(row.spans.split(","))
        assert not row.spans or sum(map(str.isdigit, text)) > 2


def test_token_files(spark, sample, texts):
    encodings = Tokenizer.from_str(read_tokenizer()).encode_batch(
        [text for _, text in texts], add_special_tokens=False
    )
    expected, start = [], 0
    for (doc_id, _), encoding in zip(texts, encodings):
        expected.append(
            (
                doc_id,
                start,
                len(encoding) + 1,
                zlib.crc32(np.array([*encoding.ids, 2], "<u4")),
            )
        )
        start += len(encoding) + 1
    assert_rows(queries.token_files(spark, sample), expected)


def test_language_accuracy_on_held_out_documents(spark, sample, table):
    labels = dict(table("documents", "doc_id", "lang"))
    predictions = queries.languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_quality_filter_per_class_recall_on_held_out_documents(spark, sample, table):
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_grades(spark, sample).collect()
        if row.held_out
    }
    predictions_and_labels = [
        (kept_by_id[doc_id], is_high_quality and not is_toxic)
        for doc_id, is_high_quality, is_toxic in table(
            "labels", "doc_id", "quality", "toxic"
        )
        if doc_id in kept_by_id
    ]
    for is_clean in (True, False):
        assert (
            np.mean(
                [
                    prediction == is_clean
                    for prediction, label in predictions_and_labels
                    if label == is_clean
                ]
            )
            > 0.9
        )


def test_cli_writes_chat_windows(spark, sample, table, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["chat_windows", "--data", sample, "--output", str(tmp_path / "windows")])
    audit_df = audit_windows(spark.read.parquet(str(tmp_path / "windows"))).drop(
        "formatted_chars", "n_windows"
    )
    assert_rows(
        audit_df,
        plain.compute_conversation_digests(
            table("conversations", "conv_id", "turn", "role", "text")
        ),
    )


def test_source_mix(spark, sample, texts):
    assert sorted(
        row.slot for row in queries.source_mix(spark, sample).collect()
    ) == list(range(len(texts)))


def test_benchmark_overlap(spark, sample, texts, table):
    rows = plain.compute_contamination(texts, table("benchmark", "item_id", "text"))
    expected = [
        (*counts, len(items), plain.sha256(",".join(items)), verdict)
        for *counts, items, verdict in rows
    ]
    assert_rows(queries.benchmark_overlap(spark, sample), expected)


def test_near_duplicates(spark, sample, texts):
    assert_rows(queries.near_duplicates(spark, sample), plain.near_duplicates(texts))


def test_nearest_vectors(spark, sample, table):
    expected = plain.top_k(table("embeddings", "vec_id", "embedding"), 20, every=20)
    assert_rows(queries.nearest_vectors(spark, sample), expected)
