"""Repartitioning of key groups by row count.

Adaptive query execution sizes partitions by compressed shuffle bytes, while a sort holds the rows
uncompressed. So the better the rows compress, the more memory each task needs.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.keys import join_null_safe


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Repartition `df` so that no partition significantly exceeds `max_rows`.

    Rows with the same `keys` share a partition unless they exceed the limit. This rescans the keys,
    and collects and broadcasts one count per group, so the keys must have low cardinality.
    """
    groups = (
        df.groupBy(*keys)
        .count()
        .toArrow()
        .sort_by([(key, "ascending") for key in keys])
    )
    counts = groups["count"].to_pylist()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    target_rows = min(math.ceil(sum(counts) / parallelism), max_rows)

    assignments = []
    num_partitions = 0
    remaining_capacity = 0
    for count in counts:
        num_splits = math.ceil(count / max_rows)
        if count > remaining_capacity:
            num_partitions = num_partitions + num_splits
            remaining_capacity = target_rows
        assignments.append([num_partitions - num_splits, num_splits])
        remaining_capacity -= count
    groups = groups.select(keys).append_column(
        "_place", pa.array(assignments, pa.list_(pa.int32()))
    )
    partition_lookup = F.broadcast(df.sparkSession.createDataFrame(groups))

    # Assignment must be deterministic on retry. Hashing the partition id spreads exact duplicates.
    partition_id_sql = (
        "_place[0] + int(pmod(xxhash64(*, spark_partition_id()), _place[1]))"
    )
    assigned = join_null_safe(df, partition_lookup, keys, "left")
    assigned = assigned.selectExpr(
        "* EXCEPT (_place)", f"coalesce({partition_id_sql}, 0) AS _task"
    )
    return assigned.repartitionById(max(num_partitions, 1), "_task").select(*df.columns)
