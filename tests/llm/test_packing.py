from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from ordermill.llm.packing_plan import best_fit_decreasing, plan_packing
from ordermill.llm.tokenizing import encode_packed_ids
from tests.llm.corpus import (
    TOKENIZER_FILE,
    assert_extra_columns_preserved,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    unpack_token_ids,
)
from tests.plans import get_max_partition_fraction
from tests.support import assert_same_rows


@settings(max_examples=30, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_plan_packs_each_piece_once_within_capacity(counts):
    plan = plan_packing(np.array([0, *counts]))
    packed_counts = Counter()
    for pattern, n_sequences in plan.items():
        assert 0 < sum(pattern) <= len(counts)
        for length in pattern:
            packed_counts[length] += n_sequences
    assert packed_counts == Counter(dict(enumerate(counts, start=1)))


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 35, 25]] = 6000
    assert plan_packing(histogram) == {(40, 35, 25): 6000}
    assert best_fit_decreasing(histogram).total() == 6750


def test_lognormal_lengths_pack_with_minimal_padding():
    lengths = np.random.default_rng(1).lognormal(4.5, 1, 50_000).astype(int) % 256 + 1
    assert plan_packing(np.bincount(lengths)).total() < 1.001 * lengths.sum() / 256


def test_edge_case_rows_are_split_and_packed_contiguously(spark):
    tokens_df = encode_packed_ids(
        documents(spark, make_edge_case_rows()), TOKENIZER_FILE, end_id=0
    )
    packed_df = pack_pieces(split_into_pieces(tokens_df, 128), 128)
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = [*encode_with_reference_tokenizer(text), 0]
        starts = [
            max(end - 128, 0)
            for end in range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)
        ]
        for piece, (start, stop) in enumerate(
            zip(starts, [*starts[1:], len(ids)], strict=True)
        ):
            expected.append((doc_id, piece, start, stop - start, ids[start:stop]))
    pieces = packed_df.collect()
    assert_same_rows(
        [(*row[:4], unpack_token_ids(row.ids)) for row in pieces], expected
    )

    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    total_tokens = sum(row.length for row in pieces)
    assert sorted(sequences) == list(range(-(-total_tokens // 128)))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 128
    )
    for row in pieces:
        assert sequences[row.sequence_id][row.offset :][
            : row.length
        ] == unpack_token_ids(row.ids)


def test_empty_pieces_get_null_offsets_and_oversized_pieces_raise(spark):
    docs_df = documents(spark, [(1, "abc"), (2, ""), (3, None)])
    pieces_df = docs_df.selectExpr(
        "*", "0 AS piece", "n_chars AS length", "'old' AS offset"
    )
    packed_rows = pack_pieces(pieces_df, 3).collect()
    assert_extra_columns_preserved(packed_rows)
    assert {row.doc_id: row.offset for row in packed_rows} == {1: 0, 2: None, 3: None}
    with pytest.raises(ValueError, match="longer than 2"):
        pack_pieces(pieces_df, 2)


def test_equal_length_pieces_do_not_cause_partition_skew(shuffling):
    pieces_df = shuffling.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "5 AS length"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert get_max_partition_fraction(packed_df) < 0.45
    positions = {(row.sequence_id, row.offset) for row in packed_df.collect()}
    assert positions == {
        (sequence_id, offset) for sequence_id in range(1500) for offset in (0, 5)
    }
