"""Exact near-duplicate detection by cosine similarity, with most of the work done in int8.

Each unit vector x is quantized to `scale * code` with known error e = ||x - scale * code||. By the
Cauchy-Schwarz inequality, the quantized dot product of x and y is within e_x + e_y + e_x * e_y of
their cosine similarity, so pairs that miss the threshold by more than that can be safely pruned.

Distinct vectors are hash-partitioned into blocks, and each pair of blocks forms a tile. Only the
int8 codes are shuffled to the tiles to find candidates, and only those candidates are then shuffled
in full precision. A tile returns link counts and a spanning forest instead of individual pairs. As
in any exact search, the number of dot products is quadratic in the number of distinct vectors, but
the work per task is not.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.functions.sql import named_columns
from ordermill.llm.batches import Batches, Ragged, bounded_slices
from ordermill.llm.frames import working_tables
from ordermill.llm.union_find import DisjointSets, connected_components, min_id_in_set
from ordermill.operators.skew import join_lookup
from ordermill.storage import materialize

# Dot products of int8 codes are integers, exact in float32 up to this many dimensions.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2

# Allows for floating-point error in the scales and error bounds.
_TOLERANCE = 1e-5

_PANEL_SIZE = 1024
_MAX_BLOCK_VALUES = 4 << 20


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, block_size: int = 65_536
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Vectors of equal dimension are linked if their double-precision cosine similarity is at least
    `threshold`. Vectors that are null, empty or zero, contain a null or non-finite value, or have
    no id are never linked and always kept. Duplicate rows link to each other, and rows with the
    same id belong to the same component.
    """
    is_valid = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"""
    digest = "unhex(md5(string(transform(embedding, x -> double(x)))))"
    with working_tables(vectors.sparkSession) as persist_result:
        key_columns = named_columns(
            vec_id="bigint(vec_id)", digest=f"IF({is_valid}, {digest}, NULL)"
        )
        rows = materialize(vectors.select(*key_columns, "embedding"))
        valid_rows = rows.where("digest IS NOT NULL")
        dedup_aggs = named_columns(
            first="min(vec_id)", copies="count(*)", embedding="first(embedding)"
        )
        distinct_vectors = materialize(
            _quantize_vectors(valid_rows.groupBy("digest").agg(*dedup_aggs))
        )
        edges = materialize(
            _find_similarity_edges(distinct_vectors, threshold, block_size)
        )

        neighbor_counts = edges.groupBy("digest").agg(
            *named_columns(reached="sum(reached)")
        )
        totals = distinct_vectors.join(neighbor_counts, "digest", "left")
        totals = totals.select(
            "digest", "first", *named_columns(n_links="copies - 1 + nvl(reached, 0)")
        )
        link_counts = join_lookup(
            rows.drop("embedding"), materialize(totals), ["digest"], ["vec_id"]
        )
        link_counts = materialize(
            link_counts.selectExpr("vec_id", "first", "nvl(n_links, 0) AS n_links")
        )

        duplicate_edges = link_counts.where("vec_id != first").selectExpr(
            "vec_id AS node", "first AS parent"
        )
        components = connected_components(
            duplicate_edges.union(edges.select("first", "parent"))
        )
        joined = link_counts.join(components.toDF("vec_id", "parent"), "vec_id", "left")
        result_columns = named_columns(
            component_id="coalesce(parent, vec_id)", kept="parent IS NULL"
        )
        return persist_result(joined.select("vec_id", "n_links", *result_columns))


def quantize(vectors: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Normalize and quantize finite, nonzero vectors, returning int8 codes, scales and errors."""
    starts = vectors.offsets[:-1]
    row_indices = vectors.owners
    values = vectors.values.astype(np.float64)
    scaled = values / np.maximum.reduceat(np.abs(values), starts)[row_indices] * 127
    scales = 1 / np.sqrt(np.add.reduceat(scaled**2, starts))
    codes = np.rint(scaled)
    errors = scales * np.sqrt(np.add.reduceat((scaled - codes) ** 2, starts))
    return Ragged(codes.astype(np.int8), vectors.offsets), scales, errors


def _quantize_vectors(vectors: DataFrame) -> DataFrame:
    def quantize_batches(batches: Batches) -> Batches:
        for input_batch in batches:
            for row_slice in bounded_slices(
                input_batch["embedding"].value_lengths().to_numpy(), 1 << 20
            ):
                codes, scales, errors = quantize(
                    Ragged.from_lists(input_batch["embedding"][row_slice])
                )
                new_columns = {
                    "dims": codes.lengths,
                    "code": codes.to_bytes(),
                    "scale": scales,
                }
                batch = input_batch[row_slice]
                for name, values in (new_columns | {"error": errors}).items():
                    batch = batch.append_column(name, pa.array(values))
                yield batch

    schema = f"{vectors.schema.toDDL()}, dims bigint, code binary, scale double, error double"
    return vectors.mapInArrow(quantize_batches, schema)


def _choose_block_count(vectors: DataFrame, block_size: int, n_partitions: int) -> int:
    """Choose enough blocks to bound block size and give each partition a tile.

    Using more would increase data replication.
    """
    n_vectors, n_values = vectors.selectExpr("count(*)", "nvl(sum(dims), 0)").first()
    blocks_for_parallelism = min(math.sqrt(2 * n_partitions), n_vectors / _PANEL_SIZE)
    return math.ceil(
        max(
            n_vectors / block_size,
            n_values / _MAX_BLOCK_VALUES,
            blocks_for_parallelism,
            1,
        )
    )


def _find_similarity_edges(
    vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return each linked vector's matching row count (`reached`) and `parent` within each tile."""
    n_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = _choose_block_count(vectors, block_size, n_partitions)
    with_blocks = vectors.selectExpr(
        "*", f"int(pmod(xxhash64(digest), {n_blocks})) AS block"
    )
    block_pair = (
        "other -> struct(least(block, other) AS low, greatest(block, other) AS high)"
    )
    tiles = f"inline(transform(sequence(0, {n_blocks - 1}), {block_pair}))"
    tiled_codes = with_blocks.selectExpr(
        "digest", "dims", "block", "code", "scale", "error", tiles
    )

    def find_candidates(rows: pa.Table) -> pa.Table:
        return rows.select(["low", "high", "digest"]).filter(
            Tile(rows, threshold).candidates()
        )

    def verify_candidates(rows: pa.Table) -> pa.Table:
        link_counts, components = Tile(rows, threshold).links()
        parents = min_id_in_set(rows["first"].to_numpy(), components)
        columns = [rows["digest"], rows["first"], link_counts, parents]
        return pa.table(columns, ["digest", "first", "reached", "parent"]).filter(
            link_counts > 0
        )

    # Tiles are small but compute-heavy, so repartition explicitly to prevent AQE coalescing.
    by_tile = tiled_codes.repartition(
        max(n_partitions, n_blocks), "dims", "low", "high"
    )
    candidates = by_tile.groupBy("dims", "low", "high").applyInArrow(
        find_candidates, "low int, high int, digest binary"
    )
    full_precision_tiles = candidates.join(with_blocks, "digest").groupBy(
        "dims", "low", "high"
    )
    return full_precision_tiles.applyInArrow(
        verify_candidates, "digest binary, first long, reached long, parent long"
    )


class Tile:
    """All-pairs comparison between the vectors in blocks `low` and `high`."""

    def __init__(self, rows: pa.Table, threshold: float):
        self.rows, self.threshold = rows, threshold
        codes = Ragged.from_bytes(rows["code"].combine_chunks(), "i1").values
        self.codes = codes.reshape(len(rows), -1)
        self.dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        self.scales = rows["scale"].to_numpy()
        self.errors = rows["error"].to_numpy()

    def candidates(self) -> np.ndarray:
        """Return a mask of the vectors that may have a match in this tile."""
        is_candidate = np.zeros(len(self.rows), bool)
        for left, right, _ in self._possible_pairs():
            is_candidate[left] = is_candidate[right] = True
        return is_candidate

    def links(self) -> tuple[np.ndarray, DisjointSets]:
        """Return each vector's matching row count and the connected components in this tile."""
        values = Ragged.from_lists(self.rows["embedding"].combine_chunks()).values
        vectors = values.astype(np.float64).reshape(len(self.rows), -1)
        # Scaling by a power of two prevents overflow without losing precision.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        copy_counts = self.rows["copies"].to_numpy()
        link_counts = np.zeros(len(vectors), np.int64)
        components = DisjointSets(len(vectors))
        for left, right, pair_mask in self._possible_pairs():
            for index, row_mask in zip(left, pair_mask, strict=True):
                candidates = right[row_mask]
                cosines = (
                    vectors[candidates]
                    @ vectors[index]
                    / (norms[candidates] * norms[index])
                )
                row_mask[row_mask] = cosines >= self.threshold
            link_counts[left] += pair_mask @ copy_counts[right]
            link_counts[right] += copy_counts[left] @ pair_mask
            rows, columns = np.nonzero(pair_mask)
            components.union(left[rows], right[columns])
        return link_counts, components

    def _possible_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield left indices, right indices and a mask of unpruned pairs for each panel pair."""
        low = self.rows["low"][0].as_py()
        high = self.rows["high"][0].as_py()
        for panel_index, left in enumerate(self._panels(low)):
            left_codes = self.codes[left].astype(self.dtype)
            for right in self._panels(high)[panel_index if low == high else 0 :]:
                products = left_codes @ self.codes[right].astype(self.dtype).T
                products *= self.scales[right].astype(self.dtype)
                if left[0] == right[0]:
                    products[np.tri(len(left), dtype=bool)] = -np.inf
                # Prune most rows early using their maximum dot product and the largest error bound.
                max_products = products.max(axis=1, keepdims=True)
                is_candidate = self._may_link(
                    max_products, left, self.errors[right].max()
                )[:, 0]
                pair_mask = self._may_link(
                    products[is_candidate], left[is_candidate], self.errors[right]
                )
                rows = pair_mask.any(axis=1)
                columns = pair_mask.any(axis=0)
                yield left[is_candidate][rows], right[columns], pair_mask[rows][
                    :, columns
                ]

    def _may_link(
        self, products: np.ndarray, left: np.ndarray, right_errors: np.ndarray
    ) -> np.ndarray:
        left_errors = self.errors[left, None]
        upper_bound = (
            products * self.scales[left, None]
            + left_errors
            + right_errors
            + left_errors * right_errors
        )
        return upper_bound + _TOLERANCE >= self.threshold

    def _panels(self, block: int) -> list[np.ndarray]:
        indices = np.flatnonzero(self.rows["block"].to_numpy() == block)
        return [
            indices[start : start + _PANEL_SIZE]
            for start in range(0, len(indices), _PANEL_SIZE)
        ]
