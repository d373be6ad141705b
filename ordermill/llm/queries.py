"""Queries that run each corpus operator on a full input table and return compact per-row results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.sql import named_columns
from ordermill.llm.byte_bpe import encode_texts, tokenizer_from_ranks
from ordermill.llm.embedding_dedup import find_near_duplicate_vectors
from ordermill.llm.minhash_dedup import MinHashSettings, find_near_duplicate_groups
from ordermill.llm.packing import split_into_pieces, pack_pieces
from ordermill.llm.pii import pseudonymize
from ordermill.llm.quality import score_quality
from ordermill.llm.substring_dedup import remove_repeats
from ordermill.llm.token_counts import max_prefix_length, prefix_token_counts
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.tokenizing import encode_packed_ids, vocabulary_path
from ordermill.llm.words import words_sql
from ordermill.queries.workspace import new_run

log = logging.getLogger(__name__)

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024

SECRET_CONF_KEY = "spark.ordermill.pseudonyms.secret"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, or a public default suitable only for trial runs."""
    if secret := spark.conf.get(SECRET_CONF_KEY, None):
        return secret
    log.warning("%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY)
    return "trial run"


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents, append EOS ID 0 and split them into checksummed pieces that fit a sequence."""
    tokens_df = encode_packed_ids(docs, vocabulary_path(TOKENIZER_FILE), end_id=0)
    pieces_df = split_into_pieces(tokens_df, SEQUENCE_TOKENS)
    return pieces_df.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    return pack_pieces(
        build_checksummed_pieces(documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit in 1,024 tokens."""
    counts_df = prefix_token_counts(
        documents(spark, data_dir), vocabulary_path(TOKENIZER_FILE)
    )
    size_cols = named_columns(
        n_bytes="bigint(octet_length(text))",
        n_tokens="n_tokens",
        over_limit=f"n_tokens > {TOKEN_LIMIT}",
    )
    return counts_df.select(
        "doc_id", *size_cols, max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit")
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token IDs and of the decoded bytes."""
    tokenizer_json = tokenizer_from_ranks(vocabulary_path(RANKS_FILE))
    return encode_texts(
        documents(spark, data_dir), tokenizer_json, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(bytes, 256) AS decoded_sha256",
        "coalesce(try_element_at(ends, -1), 0) AS last_offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and remaining text digest."""
    digest_expr = f"sha2(array_join({words_sql('text')}, ' '), 256) AS kept_sha256"
    deduplicated_df = remove_repeats(
        documents(spark, data_dir).select("doc_id", "text"), min_words=20
    )
    return deduplicated_df.selectExpr("doc_id", "n_words", "n_removed", digest_expr)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distance from its cohort and quality filter result."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored_df = score_quality(documents(spark, data_dir))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII replaced by pseudonyms."""
    return pseudonymize(documents(spark, data_dir), get_pseudonym_secret(spark))


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.95
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity of three-word shingles."""
    settings = MinHashSettings(shingle_words=3, min_percent=85)
    return find_near_duplicate_groups(documents(spark, data_dir), settings)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token IDs to binary shards and read back each document's offset, length and checksum."""
    output_dir = new_run(spark).location("token_ids")
    tokens_df = encode_packed_ids(
        documents(spark, data_dir), vocabulary_path(TOKENIZER_FILE), end_id=2
    )
    write_token_files(tokens_df, output_dir)
    stored_df = read_token_files(spark, output_dir)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
