"""Ranks, row numbers, quantiles and gaps, without sorting a whole table or group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sql import named_columns
from ordermill.operators.keys import join_null_safe, union_all

# Values are ranked in logarithmic bands, each about 1/64 wider than the previous one.
_BANDS_PER_E_FOLD = 64

# The low bits of `monotonically_increasing_id`, which hold the row index within a partition.
_ROW_IN_PARTITION_MASK = 2**33 - 1

# Ids are compared hierarchically: in blocks of 2^17, then 2^40, then on each side of zero.
_GAP_LEVEL_BITS = (17, 40, 63)


def with_dense_ranks(
    df: DataFrame, group_col: str, value_col: str, asc_rank_col: str, desc_rank_col: str
) -> DataFrame:
    """Add ascending and descending dense ranks of `value_col` per `group_col`. Nulls sort highest.

    A plain window would sort all of a state's products in one task. Instead, distinct values are
    ranked within narrow value bands, and each local rank is offset by the cumulative size of the
    lower bands. A group has a few thousand bands at most.
    """
    band_sql = (
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BANDS_PER_E_FOLD})"
    )
    local_ranks = (
        df.select(group_col, value_col)
        .distinct()
        .selectExpr("*", f"struct({group_col} AS owner, {band_sql} AS level) AS _band")
        .selectExpr(
            "*", f"row_number() OVER (PARTITION BY _band ORDER BY {value_col}) AS _step"
        )
    )
    band_order = "ORDER BY _band.level NULLS LAST"
    band_offsets = (
        local_ranks.groupBy("_band")
        .agg(*named_columns(_size="max(_step)"))
        .selectExpr(
            "_band",
            f"sum(_size) OVER (PARTITION BY _band.owner {band_order}) - _size AS _below",
            "sum(_size) OVER (PARTITION BY _band.owner) AS _total",
        )
    )
    ranks = local_ranks.join(band_offsets, "_band").selectExpr(
        group_col,
        value_col,
        f"_below + _step AS {asc_rank_col}",
        f"_total + 1 - _below - _step AS {desc_rank_col}",
    )
    return join_null_safe(df, ranks, [group_col, value_col], "inner")


def add_sequential_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Assign consecutive ids in partition order, without shuffling the rows.

    The input is read twice, to count each partition and to assign ids, so it must come from a
    checkpoint. One count per partition is collected to the driver.
    """
    partition_sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
    start_ids = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    start_id_sql = f"array({', '.join(f'{start_id}L' for start_id in start_ids)})[spark_partition_id()]"
    offset_sql = f"monotonically_increasing_id() & {_ROW_IN_PARTITION_MASK}"
    return df.selectExpr(f"{start_id_sql} + ({offset_sql}) AS {id_col}", "*")


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute each key's total `line_count` and named quantiles from counts per key and value.

    Only the histogram is sorted, so this suits low-cardinality values such as days.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(line_count) OVER ({partition_by} ORDER BY {value_col}) AS _reached",
        f"sum(line_count) OVER ({partition_by}) AS _total",
    )
    quantile_exprs = {
        name: f"min({value_col}) FILTER (WHERE _reached >= {probability} * _total)"
        for name, probability in quantiles.items()
    }
    return cumulative.groupBy(*keys).agg(
        *named_columns(line_count="sum(line_count)", **quantile_exprs)
    )


def find_sequence_gaps(df: DataFrame, id_col: str) -> DataFrame:
    """Return the ranges of missing integers between the minimum and maximum of `id_col`.

    Adjacent ids are compared within blocks, and each block is collapsed to one span for the next
    level. Cost scales with the number of ids, not the gap width, and no window partition exceeds
    2^23 rows. `missing_count` is null if it would overflow a bigint.
    """
    ids = df.select(id_col).where(f"{id_col} IS NOT NULL").distinct()
    spans = ids.selectExpr(f"{id_col} AS low", f"{id_col} AS high")
    pairs = []
    for bits in _GAP_LEVEL_BITS:
        block_window = f"OVER (PARTITION BY shiftright(low, {bits}) ORDER BY low)"
        adjacent_spans = spans.selectExpr(
            "high",
            f"lead(low) {block_window} AS next_low",
            f"first(low) {block_window} AS block_low",
        )
        pairs.append(adjacent_spans)
        spans = adjacent_spans.where("next_low IS NULL").selectExpr(
            "block_low AS low", "high"
        )
    zero_boundary = named_columns(
        high="max(IF(low < 0, high, NULL))", next_low="min(IF(low < 0, NULL, low))"
    )
    return (
        union_all([*pairs, spans.agg(*zero_boundary)])
        .where("try_subtract(next_low, 1) > high")
        .selectExpr("high + 1 AS gap_start", "next_low - 1 AS gap_end")
        .selectExpr(
            "*", "try_add(try_subtract(gap_end, gap_start), 1) AS missing_count"
        )
    )
