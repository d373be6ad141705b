from itertools import combinations
from random import Random

import numpy as np
import pytest

from ordermill.llm.batches import Ragged
from ordermill.llm.minhash_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ordermill.llm.superminhash import compute_signatures
from ordermill.llm.union_find import connected_components
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    find_connected_components,
    split_words,
)
from tests.support import assert_same_rows


def get_shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def deduplicate_brute_force(rows, settings):
    shingle_sets = [
        (doc_id, get_shingles(text, settings.shingle_words)) for doc_id, text in rows
    ]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 100 * len(a & b) >= settings.min_percent * len(a | b)
    ]
    labels = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_early_termination_does_not_change_signatures():
    elements = np.arange(300, dtype=np.uint64)
    element_signatures = compute_signatures(Ragged(elements, np.arange(301)), 31)
    assert (np.sort(element_signatures >> np.uint64(48)) == np.arange(31)).all()
    set_signatures = compute_signatures(Ragged(elements, np.array([0, 2, 40, 300])), 31)
    assert (set_signatures == np.minimum.reduceat(element_signatures, [0, 2, 40])).all()


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    pairs = np.arange(60 * 2000, dtype=np.uint64).reshape(-1, 60)
    sides = (
        Ragged(side.ravel(), 45 * np.arange(2001))
        for side in (pairs[:, :45], pairs[:, 15:])
    )
    estimates = np.equal(*(compute_signatures(side, 127) for side in sides)).mean(
        axis=1
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 127


def test_groups_match_brute_force_on_edge_cases_and_threshold_pairs(spark):
    distinct_words = [f"w{i}" for i in range(102)]
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(3, 29_000)),
        *(
            (21 + i, text)
            for i, text in enumerate(["Two\tWORDS", "two words", "É a", "é a", ""])
        ),
        (30, " ".join(distinct_words)),
        (31, " ".join(distinct_words[:87])),
        (32, " ".join(distinct_words[16:])),
    ]
    settings = MinHashSettings(shingle_words=3, min_percent=85)
    groups = find_near_duplicate_groups(documents(spark, rows), settings).collect()
    assert_same_rows(groups, deduplicate_brute_force(rows, settings))
    assert {row.doc_id for row in groups if not row.kept} == {20, 22, 31, 2**62}


def test_multi_block_candidate_pool_matches_brute_force(shuffling):
    rng = Random(1)
    versions = [split_words(generate_text(6, 150))]
    while len(versions) < 150:
        versions.append(words := list(rng.choice(versions[:12])))
        for i in rng.sample(range(150), rng.randint(0, 6)):
            words[i] = f"edit{rng.random()}"
    rng.shuffle(versions)
    rows = [(i, " ".join(words)) for i, words in enumerate(versions)]
    settings = MinHashSettings(block_shingles=600)
    expected = deduplicate_brute_force(rows, settings)
    assert 20 < sum(row[-1] for row in expected) < 100
    assert_same_rows(
        find_near_duplicate_groups(documents(shuffling, rows), settings), expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated = drop_near_duplicates(
        documents(spark, make_edge_case_rows())
    ).collect()
    assert_extra_columns_preserved(deduplicated)
    expected = [
        row for i, row in enumerate(make_edge_case_rows()) if i not in (1, 9, 10)
    ]
    assert_same_rows([row[:2] for row in deduplicated], expected)


def test_connected_components_maps_chains_and_hubs_to_min_node(shuffling):
    chain = Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, 1000 + n) for n in range(200)),
        (7, 7),
    ]
    components_df = connected_components(
        shuffling.createDataFrame(edges, "node bigint, parent bigint")
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )
    assert_same_rows(components_df, expected.items())
