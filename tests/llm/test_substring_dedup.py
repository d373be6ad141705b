from random import Random

import pytest

from ordermill.llm.substring_dedup import find_maximal_repeats, remove_repeats
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def deduplicate_brute_force(rows, ngram_size):
    """Return (doc_id, original word count, remaining words) for each row."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - ngram_size + 1):
            if (ngram := tuple(words[start : start + ngram_size])) in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        remaining_words[doc_id, text] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return [
        (i, len(split_words(text)), remaining_words.get((i, text), split_words(text)))
        for i, text in rows
    ]


def assert_matches_brute_force(actual_rows, input_rows, ngram_size):
    actual = [(row.doc_id, row.n_words, split_words(row.text)) for row in actual_rows]
    assert_same_rows(actual, deduplicate_brute_force(input_rows, ngram_size))
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text)) for row in actual_rows
    )


def test_remove_repeats_handles_edge_cases_long_duplicates_and_periodic_text(spark):
    long_doc_words = split_words(generate_text(3, 30_000))
    edited_words = [
        "changed" if i % 701 == 0 else word for i, word in enumerate(long_doc_words)
    ]
    rows = [
        *make_edge_case_rows(),
        (20, " ".join(edited_words[333:9000])),
        (1, "\t".join(long_doc_words[500:519])),
        (2, "  " + "\n".join(long_doc_words[-20:])),
        (21, "so " * 3000 + "to and fro " * 500 + "so " * 19),
        (None, generate_text(1, 60)),
    ]
    actual = remove_repeats(documents(spark, rows)).collect()
    assert_matches_brute_force(actual, rows, 20)
    assert_extra_columns_preserved(actual, "n_words")
    assert all((row.doc_id, row.text) in rows for row in actual if not row.n_removed)
    assert all(row.n_chars == len(row.text) for row in actual if row.text is not None)


@pytest.mark.parametrize(("size", "anchor_words"), [(9, 2), (6, 6)])
def test_finds_all_repeats_with_high_frequency_anchors(shuffling, size, anchor_words):
    rng = Random(size)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randrange(700)))) for i in range(25)]
    actual = remove_repeats(documents(shuffling, rows), size, anchor_words).collect()
    assert_matches_brute_force(actual, rows, size)


def test_matches_with_different_sources_merge_into_one_maximal_repeat(spark):
    words = split_words(generate_text(5, 60))
    rows = [
        (1, " ".join(words[:30])),
        (2, " ".join(words[25:50])),
        (3, "new " + " ".join(words)),
    ]
    repeats_df = find_maximal_repeats(documents(spark, rows)).select(
        "doc_id", "start", "length"
    )
    assert repeats_df.collect() == [(3, 1, 50)]
