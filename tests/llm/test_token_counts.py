import json
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ordermill.llm.token_counts import (
    PrefixCounter,
    prefix_token_counts,
    count_prefix_tokens,
    truncate,
)
from tests.llm.corpus import (
    TOKENIZER_FILE,
    EDGE_CASE_FRAGMENTS,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

TEXT_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=10).map(
    "".join
) | st.text(max_size=20)


def count_prefix_tokens_brute_force(text):
    return [
        len(encode_with_reference_tokenizer(text[:length]))
        for length in range(len(text) + 1)
    ]


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(json.loads(TOKENIZER_FILE.read_text()))


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=4))
@example(
    [
        generate_text(1, 80),
        "a" * 70,
        "-" * 150,
        "0" * 40,
        "we'll  \n\n go<|endoftext|><|endoftext|>!",
    ]
)
def test_prefix_counts_match_brute_force(counter, texts):
    counts = counter.count(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert counts == [count_prefix_tokens_brute_force(text) for text in texts]


def test_prefix_counts_match_brute_force_on_edge_case_combinations(counter):
    core_fragments = ("a", " ", "\n", "\xa0", "'", "l", ".", "<|endoftext|>")
    texts = list(
        map(
            "".join,
            [
                *product(EDGE_CASE_FRAGMENTS, repeat=2),
                *product(core_fragments, repeat=4),
            ],
        )
    )
    counts = counter.count(pa.array(texts)).to_lists().to_pylist()
    assert counts == [count_prefix_tokens_brute_force(text) for text in texts]


def test_edge_case_token_counts_match_reference_tokenizer(spark):
    counts_df = prefix_token_counts(
        documents(spark, make_edge_case_rows()), TOKENIZER_FILE
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens", count_prefix_tokens(33)),
        [
            (
                i,
                len(encode_with_reference_tokenizer(t)),
                len(encode_with_reference_tokenizer((t or "")[:33])),
            )
            for i, t in make_edge_case_rows()
        ],
    )


@pytest.mark.parametrize("budget", [0, 2])
def test_truncate_keeps_longest_prefix_within_budget_for_non_monotonic_counts(
    spark, budget
):
    texts = ["An international understanding", "😀😀", "", "Hi"]
    counts = [count_prefix_tokens_brute_force(text) for text in texts]
    assert counts[0] != sorted(counts[0])
    prefix_lengths = [
        max(n for n, count in enumerate(row) if count <= budget) for row in counts
    ]
    counts_df = prefix_token_counts(
        documents(spark, list(enumerate(texts))), TOKENIZER_FILE
    )
    expected = [(i, texts[i][:n], counts[i][n]) for i, n in enumerate(prefix_lengths)]
    assert_same_rows(truncate(counts_df, budget), expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        prefix_token_counts(
            documents(spark, []), TOKENIZER_FILE.with_name("word_bpe_49k.json")
        )
