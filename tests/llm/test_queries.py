"""End-to-end tests for the corpus queries and pipeline on full tables."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ordermill.llm import brute_force_sql, queries
from tests.llm.corpus import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
)
from tests.plans import plans_run
from tests.support import assert_same_rows, run_sql, get_sample_dir

QUERIES = [
    queries.packed_pieces,
    queries.token_counts,
    queries.encoding_round_trip,
    queries.repeated_passages,
    queries.similar_vector_groups,
    queries.similar_document_groups,
    queries.stored_token_ids,
]
NATIVE_QUERIES = [queries.quality_verdicts, queries.pseudonymized_documents]
REFERENCE_SQL_BY_QUERY = {
    queries.repeated_passages: brute_force_sql.REPEATED_PASSAGES_SQL,
    queries.similar_vector_groups: brute_force_sql.SIMILAR_VECTOR_GROUPS_SQL,
    queries.similar_document_groups: brute_force_sql.SIMILAR_DOCUMENT_GROUPS_SQL,
}


def run_queries_concurrently(spark, query_functions, data_dir):
    """Run the queries concurrently, since query planning dominates runtime on data this small."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = pool.map(
            lambda query: query(spark.newSession(), data_dir).collect(), query_functions
        )
        return dict(zip(query_functions, rows, strict=True))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def results(spark):
    return run_queries_concurrently(spark, QUERIES, get_sample_dir("sf0.001"))


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(results, query):
    expected = run_sql(REFERENCE_SQL_BY_QUERY[query], get_sample_dir("sf0.001"))
    assert list(results[query][0].asDict()) == [
        column[0] for column in expected.description
    ]
    assert_same_rows(results[query], expected.fetchall())


def test_token_queries_match_reference_tokenizer(results):
    table = pq.read_table(f"{get_sample_dir('sf0.001')}/documents.parquet").sort_by(
        "doc_id"
    )
    texts = {row["doc_id"]: row["text"].encode() for row in table.to_pylist()}
    ids = {
        doc_id: encode_with_reference_tokenizer(text.decode())
        for doc_id, text in texts.items()
    }
    assert_same_rows(
        [row[:4] for row in results[queries.token_counts]],
        [(i, len(texts[i]), len(ids[i]), len(ids[i]) > 1024) for i in ids],
    )
    digests = {i: sha256(" ".join(map(str, ids[i])).encode()).hexdigest() for i in ids}
    assert_same_rows(
        [row[:4] for row in results[queries.encoding_round_trip]],
        [(i, len(ids[i]), digests[i], sha256(texts[i]).hexdigest()) for i in ids],
    )
    starts = accumulate((len(token_ids) + 1 for token_ids in ids.values()), initial=0)
    assert_same_rows(
        results[queries.stored_token_ids],
        [(i, next(starts), len(ids[i]) + 1, checksum([*ids[i], 2])) for i in ids],
    )
    pieces = results[queries.packed_pieces]
    total_tokens = sum(len(token_ids) + 1 for token_ids in ids.values())
    assert all(
        p.ids_crc32 == checksum([*ids[p.doc_id], 0][p.start :][: p.length])
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= total_tokens // 2048 + 2


def test_quality_matches_labels_and_pii_is_replaced_without_python_udfs(spark):
    with plans_run(spark) as plans:
        quality_rows, pseudonymized_rows = run_queries_concurrently(
            spark, NATIVE_QUERIES, get_sample_dir("sf0.01")
        ).values()
    assert not re.search("Python|Pandas|InArrow|ExistingRDD", "".join(plans))
    labels = dict(
        run_sql(
            "SELECT doc_id, quality FROM labels", get_sample_dir("sf0.01")
        ).fetchall()
    )
    labeled_rows = [
        row for row in quality_rows if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in labeled_rows]) > 0.99
    texts = dict(
        run_sql(
            "SELECT doc_id, text FROM documents", get_sample_dir("sf0.01")
        ).fetchall()
    )
    for row in pseudonymized_rows:
        pii_values = re.findall(
            r"\S+@\S+|\(\d+\) \d+-\d+|(?:\d+\.){3}\d+", texts[row.doc_id]
        )
        assert not any(value in row.text for value in pii_values)
        assert (row.text != texts[row.doc_id]) == (row.n_replaced > 0)


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name in ("documents", "embeddings"):
        table = pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(table[:0], tmp_path / f"{name}.parquet")
    all_queries = [corpus_pipeline.run, *QUERIES, *NATIVE_QUERIES]
    assert not any(run_queries_concurrently(spark, all_queries, str(tmp_path)).values())


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = generate_text(20, 60)
    unique_text = generate_text(21, 90)
    # Synthetic data: a near-duplicate, a repeated passage and an email address.
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(3, 29_000)),
        (21, passage),
        (22, f"{passage} {unique_text}"),
        (23, f"{generate_text(22, 40)} ann@example.org"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0").collect()
    ids = {piece.doc_id: unpack_token_ids(piece.ids) for piece in pieces}
    assert len(pieces) == len(ids) and set(ids) == {None, 5, 9, 10, 21, 22, 23}
    assert ids[21] == [*encode_with_reference_tokenizer(passage), 0] and ids[22] == [
        *encode_with_reference_tokenizer(unique_text),
        0,
    ]
    prefix_ids = encode_with_reference_tokenizer(generate_text(22, 40))
    assert ids[23][: len(prefix_ids)] == prefix_ids and ids[23] != [
        *encode_with_reference_tokenizer(rows[-1][1]),
        0,
    ]
