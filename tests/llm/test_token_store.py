import heapq
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sunward.llm import arrays, tokenizer
from sunward.llm.huffman import HuffmanCode, code_lengths
from sunward.llm.token_store import TokenStore, write_token_store
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [
    *"aBé ß×'s t,.1\n\t\u00a0\u2003\u0085漢",
    "  ",
    "\n\n",
    "'re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return tokenizer.Encoder(tokenizer.read_tokenizer(request.param))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_does_not_change_token_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert arrays.list_array(ids, offsets).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 50)
    for text in (generate_text(seed, 100) for seed in range(3)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 60), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_length):
    lengths = code_lengths(np.array(counts), max_length).tolist()
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_length + 1), repeat=len(counts))
        if sum(0.5**bits for bits in candidate) <= 1
    ]
    assert (
        tuple(lengths) in valid_lengths
        and np.dot(lengths, counts) == np.dot(valid_lengths, counts).min()
    )


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 1000, 500)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert code_lengths(counts, 24) @ counts == cost
    with pytest.raises(ValueError, match="cannot be coded"):
        code_lengths(counts, 8)


def test_codes_are_canonical():
    data, offsets, checkpoints = HuffmanCode(
        np.array([2, 1, 3, 0, 3], np.uint8), 2
    ).encode(np.array([1, 0, 2, 4]), np.array([0, 4]))
    assert data[: offsets[-1]].tolist() == [
        0b0_10_110_11,
        0b1_0000000,
    ] and checkpoints.tolist() == [0, 3]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 29), min_size=1), min_size=1),
    st.sampled_from([5, 9, 18]),
    st.integers(1, 9),
)
def test_each_checkpoint_decodes_independently(blocks, max_length, interval):
    code = HuffmanCode(code_lengths(2 ** np.arange(30), max_length), interval)
    data, offsets, checkpoints = code.encode(
        np.concatenate(blocks), arrays.lengths_to_offsets([*map(len, blocks)])
    )
    checkpoint_iter = iter(checkpoints)
    for block, start, stop in zip(blocks, offsets, offsets[1:]):
        for chunk in (block[i : i + interval] for i in range(0, len(block), interval)):
            assert (
                code.decode(
                    data[start:stop],
                    np.array([next(checkpoint_iter)]),
                    np.array([len(chunk)]),
                ).tolist()
                == chunk
            )


def test_store_round_trips_token_ids_in_order_and_supports_range_reads(spark, tmp_path):
    rows = [(n * 7919 % 101 - 50, generate_text(n, n)) for n in range(101)] + [
        *enumerate(EDGE_CASE_TEXTS, 2**62),
        (None, "no id"),
    ]
    rows += [(-50, ""), (77, "<|endoftext|> inside")]
    tokenizer_json = tokenizer.read_tokenizer()
    write_token_store(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_json,
        2,
        checkpoint_interval=16,
        max_tokens_per_file=999,
    )
    store = TokenStore.open(spark, str(tmp_path))
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected_ids = [
        np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for _, text in rows
    ]
    starts = arrays.lengths_to_offsets([*map(len, expected_ids)]).tolist()
    assert_rows(
        store.read(),
        [
            (row[0], start, len(token_ids), token_ids.tobytes())
            for row, start, token_ids in zip(rows, starts, expected_ids)
        ],
    )

    file_tables = [
        pq.read_table(file) for file in sorted(tmp_path.glob("blocks/*.parquet"))
    ]
    blocks = pa.concat_tables(file_tables)
    assert len(file_tables) > 5 and blocks["start"].to_pylist() == starts[:-1]
    assert sum(map(len, blocks["bits"].to_pylist())) < starts[-1]
    for start, stop in [(1003, 1500), (90_001, 90_002), (5, 5)]:
        range_rows = store.read(start, stop).orderBy("start").collect()
        assert (
            b"".join(row.ids for row in range_rows)
            == np.concatenate(expected_ids)[start:stop].tobytes()
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_store_supports_zero_or_one_token(spark, tmp_path, rows):
    store = write_token_store(
        documents(spark, rows), str(tmp_path), tokenizer.read_tokenizer(), end_id=70_000
    )
    assert_rows(store.read(), [(1, 0, 1, (70_000).to_bytes(4, "little"))] * len(rows))
