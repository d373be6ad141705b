"""Shared DataFrame helpers for input normalization, temporary columns and intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.sql import named_columns
from ordermill.storage import materialize, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_FILE = 100_000


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, normalizing the text to non-null, valid UTF-8."""
    return docs.select(
        *named_columns(
            doc_id="bigint(doc_id)", text="make_valid_utf8(coalesce(text, ''))"
        )
    )


def wrap_rows(rows: DataFrame, **columns: str) -> DataFrame:
    """Nest the input in a `row` struct to avoid name collisions with the added `columns`."""
    return rows.select(F.struct("*").alias("row"), *named_columns(columns))


def unwrap_rows(rows: DataFrame, **results: str) -> DataFrame:
    """Flatten the `row` struct and append `results`, replacing any columns of the same name."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return rows.select(
        *(columns | dict(zip(results, named_columns(results), strict=True))).values()
    )


def unwrap_with_text(rows: DataFrame, text: str, **results: str) -> DataFrame:
    """Apply `unwrap_rows` with a new `text`, recomputing `n_chars` if that column exists."""
    docs = unwrap_rows(rows, text=text, **results)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def materialize_compacted(rows: DataFrame, n_rows: int) -> DataFrame:
    """Materialize roughly `n_rows` rows into a small number of files.

    Many small files inflate a table's size estimate, which can prevent a broadcast join.
    """
    return materialize(rows.repartition(n_rows // _ROWS_PER_FILE + 1))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` for a job whose steps exchange data through materialized tables.

    Steps never reuse each other's shuffle files, so Spark is set to clean them up after each step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark) as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
