"""Duplicate detection on raw lines, shared by the audit and cleaning steps.

A window over the line key would sort and shuffle every column of every line, and send all rows of
a hot key to one task. Since few keys are duplicated, candidates are found by hash and flagged with
aggregates. The flags are joined back on `ingest_ord`, which is unique and can't be skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sql import any_of, first_matching_label, named_columns
from ordermill.operators.readings import (
    SIGNED_COLUMNS,
    sign_violation_sql,
    cast_columns,
)
from ordermill.schema import LINE_KEY, require_columns
from ordermill.storage import materialize

DUPLICATE_FLAGS = ("duplicate_check", "special_duplicate_check", "has_better_copy")

# Each key's rows are spread over this many salt buckets, one for each bit of a bigint.
_SALT_BUCKETS = 64


def find_duplicate_candidates(
    lines: DataFrame, keys: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Return all lines with a duplicate key, plus any false positives from hash collisions.

    The join key is salted so that the rows of a hot key are spread across tasks.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    salt = f"pmod(hash(ingest_ord), {_SALT_BUCKETS})"
    salted_keys = (
        lines.groupBy(*named_columns(key_hash=key_hash))
        .agg(*named_columns(copies="count(*)", lanes=f"bit_or(shiftleft(1L, {salt}))"))
        .where("copies > 1")
        .selectExpr(
            "key_hash", "lanes", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS lane"
        )
        .where("bit_get(lanes, lane) = 1")
        .selectExpr("key_hash ^ lane AS probe")
    )
    return lines.join(
        salted_keys, F.expr(f"({key_hash} ^ {salt}) = probe"), "left_semi"
    )


def find_duplicates(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return `ingest_ord` and the `DUPLICATE_FLAGS` for each line with at least one flag set."""
    keys = [*within, *LINE_KEY]
    priority = f"struct({sign_violation_sql(lines.columns)} IS NOT NULL, sales IS NULL, -sales, ingest_ord)"
    candidates = cast_columns(
        find_duplicate_candidates(lines, keys), SIGNED_COLUMNS
    ).select(
        *keys,
        "sales",
        "ingest_ord",
        *named_columns(position="ingest_ord", merit=priority),
    )
    # Each group emits its earliest and its preferred line. The per-line grouping set retains the
    # lines that no other group emits.
    grouping_level = first_matching_label(
        [("grouping(position) = 0", "line"), ("grouping(sales) = 0", "sales")],
        otherwise="key",
    )
    selected_lines = (
        candidates.groupingSets(
            [keys, [*keys, "sales"], ["position"]], *keys, "sales", "position"
        )
        .agg(
            *named_columns(
                level=grouping_level,
                earliest="min(ingest_ord)",
                best="min(merit).ingest_ord",
            )
        )
        .selectExpr(
            "level", "stack(2, earliest, 'first', best, 'best') AS (ingest_ord, title)"
        )
    )
    flags = named_columns(
        duplicate_check="NOT bool_or(level = 'key' AND title = 'first')",
        special_duplicate_check="NOT bool_or(level = 'sales' AND title = 'first')",
        has_better_copy="NOT bool_or(level = 'key' AND title = 'best')",
    )
    return (
        selected_lines.groupBy("ingest_ord").agg(*flags).where(any_of(DUPLICATE_FLAGS))
    )


def flag_duplicates(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the `DUPLICATE_FLAGS`. If all are present, they are reused unless `within` is given.

    - `duplicate_check`: an earlier line has the same key.
    - `special_duplicate_check`: an earlier line has the same key and sales.
    - `has_better_copy`: cleaning prefers another line with the same key. Lines are prioritized by
      no sign rule violation, then highest sales, then earliest ingestion.

    Duplicates must also match on the `within` columns. If a key or sales column is missing, all
    flags are false. The duplicates are materialized so that Spark knows their actual size: if they
    are small enough to broadcast, the input lines need no shuffle.
    """
    if set(DUPLICATE_FLAGS).issubset(lines.columns) and not within:
        return lines
    lines = lines.drop(*DUPLICATE_FLAGS)
    require_columns(lines, ["ingest_ord", *within], "Finding repeats")
    if not {*LINE_KEY, "sales"}.issubset(lines.columns):
        return lines.select(
            "*", *named_columns(dict.fromkeys(DUPLICATE_FLAGS, "false"))
        )
    duplicates = materialize(find_duplicates(lines, within))
    return lines.join(duplicates, "ingest_ord", "left").fillna(False, DUPLICATE_FLAGS)
