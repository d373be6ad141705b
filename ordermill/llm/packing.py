"""Pack tokenized documents into as few sequences as possible, splitting only oversized documents.

Only a histogram of lengths is collected to the driver. The resulting plan allocates slots for each
length, and each piece is assigned to a sequence by its rank among pieces of the same length.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sql import named_columns
from ordermill.llm.frames import wrap_rows, unwrap_rows
from ordermill.llm.packing_plan import PackingPlan, plan_packing
from ordermill.llm.tokenizing import ID_BYTES
from ordermill.storage import materialize

_SLOT_COLUMNS = ["length", "first_rank", "times", "first_sequence", "offset"]


def split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split each document's packed `ids` into rows of `doc_id`, `piece`, `start`, `length`, `ids`.

    A document within `capacity` yields one piece. For longer documents, only the first piece may be
    shorter than `capacity`. Documents with null or empty `ids` yield no rows.
    """
    first_length = f"(n_ids - 1) % {capacity} + 1"
    start = f"IF(piece = 0, 0, {first_length} + (piece - 1) * {capacity})"
    length = f"IF(piece = 0, {first_length}, {capacity})"
    ids = f"substring(ids, int({start} * {ID_BYTES} + 1), int({length} * {ID_BYTES}))"
    return (
        tokens.selectExpr("doc_id", "ids", f"length(ids) DIV {ID_BYTES} AS n_ids")
        .where("n_ids > 0")
        .selectExpr(
            "*", f"explode(sequence(0, int((n_ids - 1) DIV {capacity}))) AS piece"
        )
        .select("doc_id", "piece", *named_columns(start=start, length=length, ids=ids))
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add gapless, zero-based `sequence_id` and `offset` to rows of `doc_id`, `piece`, `length`.

    Duplicate rows and rows without an id each get their own slot, with ties broken by id and piece.
    Rows with a null or non-positive length get nulls. A length above `capacity` raises ValueError.
    """
    spark = pieces.sparkSession
    rows = materialize(wrap_rows(pieces, length="greatest(bigint(length), 0L)"), "zstd")
    length_counts = dict(
        rows.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in length_counts:
        raise ValueError(
            f"{length_counts[capacity + 1]} pieces are longer than {capacity}"
        )
    plan = plan_packing(
        np.array([0, *(length_counts.get(n, 0) for n in range(1, capacity + 1))])
    )
    schema = ", ".join(f"{column} bigint" for column in _SLOT_COLUMNS)
    # Safe to broadcast: capacity alone bounds the slot count, typically a few slots per length.
    slots = F.broadcast(spark.createDataFrame(_build_slots(plan), schema).alias("slot"))

    join_condition = "ranked.length = slot.length AND rank >= first_rank AND rank < first_rank + times"
    assigned = (
        _rank_within_length(rows)
        .alias("ranked")
        .join(slots, F.expr(join_condition), "left")
    )
    return unwrap_rows(
        assigned, sequence_id="first_sequence + rank - first_rank", offset="offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    pieces_agg = named_columns(
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))"
    )
    sequences = (
        packed_pieces.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(*pieces_agg)
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _build_slots(plan: PackingPlan) -> pd.DataFrame:
    """Build a lookup table mapping rank ranges to sequences for each slot in each pattern."""
    slots, next_rank, next_sequence = [], {}, 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length in pattern:
            slots.append(
                (
                    length,
                    next_rank.setdefault(length, 0),
                    n_sequences,
                    next_sequence,
                    offset,
                )
            )
            next_rank[length] += n_sequences
            offset += length
        next_sequence += n_sequences
    return pd.DataFrame(slots, columns=_SLOT_COLUMNS, dtype="int64")


def _rank_within_length(rows: DataFrame) -> DataFrame:
    """Assign zero-based ranks within each length, salting to spread common lengths across tasks."""
    n_salts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 256)
    salted = rows.selectExpr(
        "*", f"pmod(xxhash64(row.doc_id, row.piece), {n_salts}) AS part"
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS earlier"
    )
    rank_offsets = (
        salted.groupBy("length", "part")
        .count()
        .selectExpr("length", "part", offset_expr)
    )
    local_rank = "row_number() OVER (PARTITION BY length, part ORDER BY row.doc_id, row.piece, place)"
    tiebreaker = "xxhash64(_metadata.file_path, _metadata.row_index) AS place"
    joined = salted.selectExpr("*", tiebreaker).join(rank_offsets, ["length", "part"])
    return joined.selectExpr("row", "length", f"earlier + {local_rank} - 1 AS rank")
