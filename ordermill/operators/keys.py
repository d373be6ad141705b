"""Null-safe, skew-tolerant helpers for selecting and joining rows by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.schema import LINE_KEY

# Maximum number of key hashes (8 bytes each) to broadcast.
MAX_BROADCAST_HASHES = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )


def nulls_last(*sort_exprs: str) -> list[str]:
    """Append NULLS LAST to each ORDER BY expression, such as 'sales DESC' or 'row_id'."""
    return [f"{expr} NULLS LAST" for expr in sort_exprs]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, ranked by `order_by`.

    Spark plans a row number with a small limit as a WindowGroupLimit on both sides of the shuffle.
    Each task emits at most `n` rows per key, so hot keys are reduced before the shuffle.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    ranked = rows.selectExpr("*", f"{row_number_sql} AS _position")
    return ranked.where(f"_position <= {n}").drop("_position")


def with_line_key(rows: DataFrame) -> DataFrame:
    """Add the business key as a `line_key` struct column, unless it already exists.

    Structs compare null fields as equal. Deduplicating and then joining on this column therefore
    takes one shuffle, whereas a null-safe join on its two fields would require a second.
    """
    if "line_key" in rows.columns:
        return rows
    return rows.selectExpr("*", f"struct({', '.join(LINE_KEY)}) AS line_key")


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that an input with about a full table's rows is never broadcast.

    Spark estimates the size of a narrow Parquet projection from the compressed files, which
    greatly underestimates it.
    """
    return rows.hint("merge")


def prefilter_by_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the `history` rows whose key is in `batch`, ahead of an exact join.

    For a small batch, broadcast key hashes filter the history during its scan, to avoid shuffling
    years of rows for a daily load. For a large batch, the history is returned unfiltered.
    """
    if batch.count() > MAX_BROADCAST_HASHES:
        return history
    key_hash = f"xxhash64({', '.join(keys)})"
    hashes = F.broadcast(batch.selectExpr(f"{key_hash} AS _batch_hash"))
    return history.join(hashes, F.expr(f"{key_hash} = _batch_hash"), "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`.

    Neither side reuses its existing partitioning. Adaptive query execution therefore sees the
    actual size of both, and can broadcast a small side or split a skewed partition.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())
