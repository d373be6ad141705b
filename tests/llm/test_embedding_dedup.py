import numpy as np

from ordermill.llm.batches import Ragged
from ordermill.llm.embedding_dedup import find_near_duplicate_vectors, quantize
from tests.llm.corpus import find_connected_components
from tests.support import assert_same_rows


def create_embeddings_df(spark, rows, element_type="double"):
    df = spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    ).coalesce(2)
    return df.selectExpr(
        "*", "'x' AS digest", "'x' AS block", "'x' AS kept", "'x' AS first"
    )


def test_quantized_cosine_error_is_within_bound():
    vectors = np.random.default_rng(1).standard_cauchy((400, 6))
    codes, scales, errors = quantize(Ragged(vectors.ravel(), 6 * np.arange(401)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dequantized = codes.values.reshape(-1, 6) * scales[:, None]
    error_bound = np.add.outer(errors, errors) + np.outer(errors, errors)
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantized @ dequantized.T)
        <= error_bound + 1e-12
    ).all()
    assert error_bound.max() < 0.02


def test_near_duplicates_across_blocks_match_brute_force(shuffling):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(400, 16))[np.r_[rng.integers(0, 400, 1600), [0] * 800]]
    vectors = (centres + rng.normal(size=centres.shape) * 0.22).astype(np.float32)
    vectors[-50:] = vectors[-1]
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    labels = find_connected_components(
        list(range(len(vectors))), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (i, int(row.sum()), labels[i], labels[i] == i)
        for i, row in enumerate(adjacency)
    ]
    df = create_embeddings_df(shuffling, list(enumerate(vectors.tolist())), "float")
    assert_same_rows(find_near_duplicate_vectors(df, block_size=1200), expected)


def test_handles_edge_case_vectors_and_near_threshold_similarities(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * (1 - cosine**2) ** 0.5]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *((100 + i, vector) for i, vector in enumerate(invalid_vectors)),
        (None, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, make_unit_vector(0.95 + 1e-12, 1)),
        (3, make_unit_vector(0.95 - 1e-12, -1)),
        (4, [1e300, 0.0, 0.0]),
        (5, [1e-300, 0.0, 0.0]),
        (5, [1e-300, 0.0, 0.0]),
        (6, [1.0] * 3000),
        (7, [1.0] * 2999 + [2.0]),
    ]
    expected = [(100 + i, 0, 100 + i, True) for i in range(len(invalid_vectors))]
    expected += [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    expected += [
        (4, 2, 4, True),
        *[(5, 2, 4, False)] * 2,
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(create_embeddings_df(spark, rows)), expected
    )
