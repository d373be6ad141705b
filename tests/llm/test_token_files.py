from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.batches import Ragged
from ordermill.llm.huffman import HuffmanCode, compute_code_lengths
from ordermill.llm.token_files import (
    Shard,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import (
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    unpack_token_ids,
)
from tests.support import assert_same_rows


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).tolist()
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, c) for c in candidates if sum(0.5**bits for bits in c) <= 1
    )
    assert max(lengths) <= max_bits and sum(0.5**bits for bits in lengths) == 1
    assert np.dot(counts, lengths) == min_cost


def test_codes_are_canonical_and_insufficient_max_bits_raises():
    payload, _ = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), 8).encode(
        Ragged.from_rows([[1, 4, 0, 3]], "u4")
    )
    assert payload.values.tolist() == [0b0_10_110_11, 0b1_0000000]
    with pytest.raises(ValueError, match="at most 2 bits"):
        compute_code_lengths(np.ones(5, np.int64), 2)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 40), max_size=30), max_size=5), st.integers(1, 9)
)
def test_blocks_decode_independently_from_checkpoints(rows, block_size):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(41), 12), block_size)
    payload, checkpoints = code.encode(Ragged.from_rows(rows, "u4"))
    encoded_rows = zip(
        payload.to_bytes().to_pylist(), checkpoints.to_lists().to_pylist(), strict=True
    )
    for row, (data, bit_offsets) in zip(rows, encoded_rows, strict=True):
        blocks = [row[i : i + block_size] for i in range(0, len(row), block_size)]
        for block, bit_offset in zip(blocks, bit_offsets, strict=True):
            assert (
                code.decode(
                    data, np.array([bit_offset]), np.array([len(block)])
                ).tolist()
                == block
            )


def tokens(spark, rows):
    packed = [
        (doc_id, np.array(ids, "<u4").tobytes() or None, "x") for doc_id, ids in rows
    ]
    return spark.createDataFrame(
        packed, "doc_id bigint, ids binary, payload string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def stored(shuffling, tmp_path_factory):
    rows = [
        (doc_id, encode_with_reference_tokenizer(text))
        for doc_id, text in make_edge_case_rows()
    ]
    output_dir = str(tmp_path_factory.mktemp("tokens") / "new shards")
    manifest = write_token_files(
        tokens(shuffling, rows), output_dir, shard_bytes=300
    ).collect()
    return rows, output_dir, manifest, read_token_files(shuffling, output_dir).collect()


def test_edge_case_rows_round_trip_in_doc_id_order(stored):
    rows, _, manifest, loaded_rows = stored
    assert len(manifest) > 3
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in loaded_rows], rows
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in loaded_rows] == [*sorted_doc_ids, None, None]
    assert [row.start for row in loaded_rows] == np.cumsum(
        [0, *(r.n_tokens for r in loaded_rows[:-1])]
    ).tolist()


def test_read_token_range_spans_documents_and_shards(spark, stored):
    _, output_dir, _, loaded_rows = stored
    all_token_ids = [
        token_id for row in loaded_rows for token_id in unpack_token_ids(row.ids)
    ]
    parts = read_token_range(spark, output_dir, 100, len(all_token_ids) - 300).collect()
    assert [
        token_id for part in parts for token_id in unpack_token_ids(part.ids)
    ] == all_token_ids[100:-300]


def test_detects_corruption_and_refuses_to_overwrite(spark, stored):
    _, output_dir, manifest, _ = stored
    valid_bytes = Path(
        output_dir, max(manifest, key=lambda entry: entry.n_tokens).file
    ).read_bytes()
    # Simulated corruption: a bit flip in the payload, another in the index, and a truncated file.
    bit_flipped = [
        valid_bytes[:i] + bytes([valid_bytes[i] ^ 1]) + valid_bytes[i + 1 :]
        for i in (50, -100)
    ]
    for corrupt_bytes in (*bit_flipped, valid_bytes[:-1]):
        with pytest.raises(ValueError, match="damaged|complete"):
            list(Shard(pa.BufferReader(corrupt_bytes)).documents())
    with pytest.raises(FileExistsError):
        write_token_files(tokens(spark, []), output_dir)


@pytest.mark.parametrize("rows", [[(1, [7, 7, 7])], [(1, [])]])
def test_round_trip_with_zero_or_one_distinct_token(spark, tmp_path, rows):
    write_token_files(tokens(spark, rows), str(tmp_path / "ids"))
    loaded_rows = read_token_files(spark, str(tmp_path / "ids")).collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in loaded_rows] == rows
