"""Salted joins that spread a hot key over many tasks, with or without adaptive query execution.

Each row is salted with a hash of its `spread_by` columns. The other side is replicated only for the
salts that occur with its key, so it never exceeds the input row count. Joins are null-safe.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sql import named_columns
from ordermill.operators.keys import join_null_safe

# One bucket per bit of a bigint, so that a key's salts fit in a single bitmask.
SALT_BUCKETS = 64


def with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    salt = f"int(pmod(xxhash64({', '.join(spread_by)}), {SALT_BUCKETS}))"
    return df.selectExpr("*", f"{salt} AS _salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= conf.autoBroadcastJoinThreshold()


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup` on `keys`, using a broadcast or salted join.

    A lookup within the broadcast threshold is broadcast. A larger one needs a second scan of the join
    keys in `df`. Pass `keys_from` for a cheaper source of the same keys, e.g. `df` before other joins.
    """
    if fits_broadcast(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    salted = with_salt(df, spread_by)
    key_source = salted if keys_from is None else with_salt(keys_from, spread_by)
    salted_lookup = join_null_safe(
        key_source.select(*keys, "_salt").distinct(), lookup, keys, "inner"
    )
    return join_null_safe(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Mapping[str, str],
    spread_by: Sequence[str],
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Add the group aggregates `agg_exprs` to each row, like a window partitioned by `keys`.

    Rows in groups that fail `having` are dropped, or get null aggregates if `how` is "left".
    """
    salted = with_salt(df, spread_by)
    aggregates = named_columns(
        agg_exprs, _salts="bit_or(shiftleft(1L, _salt))", _wanted=having
    )
    used_salts = (
        f"filter(sequence(0, {SALT_BUCKETS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    groups = salted.groupBy(*keys).agg(*aggregates).where("_wanted")
    salted_groups = groups.selectExpr(
        *keys, *agg_exprs, f"explode({used_salts}) AS _salt"
    )
    return join_null_safe(salted, salted_groups, [*keys, "_salt"], how).drop("_salt")
