import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from ordermill.llm.quality import (
    drop_low_quality,
    score_quality,
    compute_text_statistics,
)
from ordermill.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = Random(1)
    fragments = [*["a ", "b "] * 20, "\n", "\n\n", "\r\n", "😀<#", "\xa0", "\x0b\x0c"]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(200)
    ] + make_edge_case_rows()
    rows += [(300, "x\n \n \nx\nx \n\xa0\n\xa0"), (301, "a " * 8), (302, "a " * 9)]
    assert_same_rows(
        compute_text_statistics(documents(spark, rows)).select(
            "doc_id", *COUNT_COLUMNS
        ),
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows],
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_robust_covariance_tolerates_one_third_outliers(shuffling):
    rng = np.random.default_rng(1)
    true_covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([0, 0], true_covariance, 4000)
    outliers = np.tile([6, -6], (2000, 1))
    rows = [("mixed", *point) for point in np.r_[inliers, outliers].tolist()]
    rows += [(None, *point) for point in (inliers + 10).tolist()]
    points_df = (
        shuffling.createDataFrame(rows, "name string, x double, y double")
        .coalesce(2)
        .cache()
    )
    fitted = RobustCovariance({"x": 0.05, "y": 0.05}).fit(points_df, "name").collect()
    models = {
        m.name: (m.centre, np.linalg.inv(np.reshape(m.precision, (2, 2))))
        for m in fitted
    }
    assert models[None][0] == pytest.approx([10, 10], abs=0.15)
    assert models[None][1] == pytest.approx(true_covariance, abs=0.2)
    centre, covariance = models["mixed"]
    assert centre == pytest.approx([0, 0], abs=0.15)
    assert covariance / covariance[0, 0] == pytest.approx(true_covariance, abs=0.1)


def test_quality_is_scored_relative_to_peer_group(spark):
    def generate_tabular_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    # Synthetic data: prose, a source where tables are normal, and several kinds of low-quality text.
    valid_rows = [(i, generate_text(i, 25 + 9 * i), "en", "news") for i in range(60)]
    valid_rows += [
        (100 + i, generate_tabular_text(100 + i), "en", None) for i in range(50)
    ]
    valid_rows += [
        (None, generate_text(200, 80), None, None),
        (7, generate_text(201, 30_000), "en", "news"),
        valid_rows[0],
    ]
    repetitive_text = " ".join(
        word for word in split_words(generate_text(300, 30)) for _ in range(7)
    )
    low_quality_texts = [
        generate_tabular_text(301),
        generate_text(302, 90).upper(),
        repetitive_text,
        "ha " * 99,
        "short",
        "",
        None,
    ]
    rows = valid_rows + [
        (i, text, "en", "news") for i, text in enumerate(low_quality_texts)
    ]
    rows.append((400, generate_text(400, 90).replace(" ", "$$$ "), "en", "tiny"))
    filtered_rows = drop_low_quality(documents(spark, rows)).collect()
    assert_extra_columns_preserved(filtered_rows)
    assert_same_rows([row[:4] for row in filtered_rows], valid_rows)


def test_small_corpus_falls_back_to_fixed_rules(spark):
    scored_df = score_quality(documents(spark, make_edge_case_rows())).select(
        "doc_id", "distance", "kept"
    )
    assert_same_rows(
        scored_df,
        [(i, None, len(split_words(text)) >= 20) for i, text in make_edge_case_rows()],
    )
