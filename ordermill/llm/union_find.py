"""Connected components using union-find within partitions and pointer jumping across them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.functions.sql import named_columns
from ordermill.llm.batches import Batches
from ordermill.operators.components import is_star_forest
from ordermill.operators.skew import join_lookup
from ordermill.storage import materialize

_EDGE_BATCH_SIZE = 1_000_000


class DisjointSets:
    """Vectorized union-find over the integers 0 to size - 1. A set's root is its smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def min_id_in_set(ids: np.ndarray, sets: DisjointSets) -> np.ndarray:
    """Return, for each member, the minimum of `ids` within its set."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, sets.roots, ids)
    return min_ids[sets.roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `parent`) edges, return each `node` with its component's minimum ID as `parent`.

    Root nodes are omitted. Each iteration applies pointer jumping, which halves every path, and
    then runs union-find within each partition. The edge count never increases.
    """
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(
            partitioned.mapInArrow(_union_edge_batches, "node bigint, parent bigint")
        )
        if is_star_forest(edges):
            return edges
        grandparents = (
            edges.groupBy("node")
            .agg(*named_columns(above="min(parent)"))
            .toDF("parent", "above")
        )
        with_grandparents = join_lookup(
            edges, grandparents, ["parent"], spread_by=["node"]
        )
        edges = with_grandparents.selectExpr(
            "node", "coalesce(above, parent) AS parent"
        )


def _union_edge_batches(batches: Batches) -> Batches:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, num_rows = [], 0
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    ids, indices = np.unique(endpoints, return_inverse=True)
    sets = DisjointSets(len(ids))
    sets.union(*indices.reshape(2, -1))
    parents = ids[sets.roots]
    return pa.record_batch({"node": ids, "parent": parents}).filter(ids != parents)
