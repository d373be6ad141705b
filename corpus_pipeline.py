"""A five-stage pipeline from raw documents to packed training sequences.

Each stage consumes the previous stage's output. Near-duplicate removal precedes substring
deduplication, which would mask document similarity. Pseudonymization precedes tokenization so that
the tokens encode the pseudonyms.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.minhash_dedup import drop_near_duplicates
from ordermill.llm.packing import pack_pieces
from ordermill.llm.pii import pseudonymize
from ordermill.llm.quality import drop_low_quality
from ordermill.llm.queries import (
    SEQUENCE_TOKENS,
    build_checksummed_pieces,
    documents,
    get_pseudonym_secret,
)
from ordermill.llm.substring_dedup import remove_repeats
from ordermill.queries.workspace import new_run
from ordermill.storage import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers by language and source."""
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity of five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 50 words or more. Shorter quotations are kept."""
    return remove_repeats(docs, min_words=50, anchor_words=20, counts=False)


def pseudonymize_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms keyed by the session's secret."""
    return pseudonymize(docs, get_pseudonym_secret(spark), counts=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and position in 2,048-token sequences."""
    return pack_pieces(build_checksummed_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", pseudonymize_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to a new run folder."""
    docs = documents(spark, sf_dir)
    with new_run(spark) as run_folder:
        for name, stage in STAGES:
            with scratch_scope(spark):
                docs = run_folder.write(name, stage(spark, docs, sf_dir))
    return docs
