"""Near-duplicate document detection by Jaccard similarity of word shingles.

1. Link documents with identical shingle sets, keeping the smallest id as their representative.
2. Split SuperMinHash signatures into LSH bands. Documents that match on a band share a bucket, and
   buckets with the same smallest document id are merged into that document's *pool*.
3. Verify each pool against the full shingle sets, in bounded blocks that all include that document.
   Each block emits a spanning forest instead of individual pairs. This fully resolves small pools.
4. In larger pools, compare members of different components block by block, skipping those that
   share too few shingles with other components to match.
5. Merge the edges into connected components with union-find.

No candidates are dropped, regardless of bucket size. Exact duplicates, near duplicates and shared
boilerplate take linear time. Only pools with many pairs just below the threshold cost more, and
that work is distributed across many tasks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from ordermill.functions.sql import named_columns
from ordermill.llm.batches import Batches, Ragged, chunks
from ordermill.llm.frames import wrap_rows, select_texts, unwrap_rows, working_tables
from ordermill.llm.superminhash import compute_band_hashes, compute_shingle_sets
from ordermill.llm.union_find import DisjointSets, connected_components, min_id_in_set
from ordermill.operators.keys import top_n_per_key, prefilter_by_keys, prevent_broadcast
from ordermill.operators.skew import join_lookup, with_group_aggregates
from ordermill.storage import materialize

# Sets a minimum weight per document, which bounds the number of documents in a block.
_DOCUMENTS_PER_BLOCK = 512
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters.

    `miss_chance` is the false-negative probability for a pair exactly at the similarity threshold.
    More similar pairs are less likely to be missed.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_size: int = 6
    miss_chance: float = 1e-6
    block_shingles: int = 500_000

    @property
    def bands(self) -> int:
        match_prob = (self.min_percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss_chance, 1 - match_prob))
            if match_prob < 1
            else 1
        )


DEFAULT_SETTINGS = MinHashSettings()


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest connected id) and `kept` per row.

    A text shorter than the shingle size has a single shingle of all its words. Rows with no words
    or no id are never linked and always kept. Rows with the same id belong to the same component.
    """
    texts = select_texts(docs)
    with working_tables(docs.sparkSession) as persist_result:
        sketches = materialize(_compute_sketches(texts, settings))
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        grouped = materialize(_with_first_id(valid_sketches, "fingerprint", "left"))
        duplicate_edges = grouped.where("doc_id != first").selectExpr(
            "doc_id AS node", "first AS parent"
        )
        representatives = grouped.where("doc_id = coalesce(first, doc_id)")
        buckets = representatives.selectExpr("doc_id", "explode(bands) AS band")
        pools = (
            _with_first_id(buckets, "band")
            .selectExpr("first AS pool", "doc_id")
            .distinct()
        )
        components = _find_verified_components(
            materialize(pools), texts, duplicate_edges, settings
        )
        joined = sketches.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        result_columns = named_columns(
            component_id="coalesce(parent, doc_id)", kept="parent IS NULL"
        )
        return persist_result(joined.select("doc_id", "n_shingles", *result_columns))


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by text.

    All columns are preserved. Rows without an id are always kept.
    """
    groups = find_near_duplicate_groups(docs, settings).where("doc_id IS NOT NULL")
    status_by_id = groups.groupBy("doc_id").agg(
        *named_columns(kept="bool_and(kept)", n_rows="count(*)")
    )
    affected_ids = materialize(status_by_id.where("NOT kept OR n_rows > 1"))
    rows = wrap_rows(docs, doc_id="bigint(doc_id)")
    deduplicated = rows.join(prevent_broadcast(affected_ids), "doc_id", "left_anti")
    if not (repeated_ids := affected_ids.where("kept")).isEmpty():
        first_rows = top_n_per_key(
            prefilter_by_keys(rows, repeated_ids, ["doc_id"]), ["doc_id"], ["row.text"]
        )
        deduplicated = deduplicated.unionByName(
            first_rows.join(repeated_ids, "doc_id", "left_semi")
        )
    return unwrap_rows(deduplicated)


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in chunks(batches, "text", 1 << 19):
            shingle_sets = compute_shingle_sets(batch["text"], settings.shingle_words)
            band_hashes = compute_band_hashes(
                shingle_sets, settings.bands, settings.band_size
            )
            doc_bands = Ragged(
                band_hashes.ravel(), settings.bands * np.arange(len(shingle_sets) + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.lengths,
                    "fingerprint": list(
                        map(xxh3_128_digest, shingle_sets.to_bytes().to_pylist())
                    ),
                    "bands": doc_bands.to_lists(np.int64),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, bands array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _with_first_id(rows: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Add the minimum `doc_id` per `key` as `first`, for keys with multiple distinct ids."""
    has_multiple_ids = "min(doc_id) < max(doc_id)"
    return with_group_aggregates(
        rows, [key], {"first": "min(doc_id)"}, ["doc_id"], has_multiple_ids, how
    )


def _find_verified_components(
    pools: DataFrame,
    texts: DataFrame,
    duplicate_edges: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    candidate_ids = pools.select("doc_id")
    candidates = prefilter_by_keys(texts, candidate_ids, ["doc_id"]).join(
        candidate_ids, "doc_id", "left_semi"
    )
    shingle_sets = materialize(
        _compute_full_shingle_sets(candidates.distinct(), settings)
    )
    weight = f"greatest(n_shingles, {settings.block_shingles // _DOCUMENTS_PER_BLOCK}) AS weight"
    weighted = pools.join(shingle_sets.selectExpr("doc_id", weight), "doc_id")
    n_blocks = {"n_blocks": f"ceil(sum(weight) / {settings.block_shingles})"}
    members = materialize(
        with_group_aggregates(weighted, ["pool"], n_blocks, ["doc_id"])
    )

    blocks = "IF(doc_id = pool, sequence(0, n_blocks - 1), array(pmod(xxhash64(doc_id), n_blocks)))"
    tiles = members.selectExpr("pool", "doc_id", f"explode({blocks}) AS tile")
    components = connected_components(
        duplicate_edges.union(_verify_candidates(tiles, shingle_sets, settings))
    )

    large_pools = members.where("n_blocks > 1").drop("n_blocks")
    if large_pools.isEmpty():
        return components
    tiles = _build_cross_component_tiles(
        _find_unresolved_members(large_pools, components, shingle_sets, settings),
        settings,
    )
    return connected_components(
        components.union(_verify_candidates(tiles, shingle_sets, settings))
    )


def _compute_full_shingle_sets(
    texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in chunks(batches, "text"):
            shingle_sets = compute_shingle_sets(batch["text"], settings.shingle_words)
            columns = [
                batch["doc_id"],
                shingle_sets.lengths,
                shingle_sets.to_lists(np.int64),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "shingles"])

    return texts.mapInArrow(
        shingle_batches, "doc_id bigint, n_shingles bigint, shingles array<bigint>"
    )


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return members, with their `component`, that share enough shingles with other components."""
    labelled = members.join(components.toDF("doc_id", "parent"), "doc_id", "left")
    component_expr = "coalesce(parent, doc_id) AS component"
    labelled = materialize(labelled.selectExpr(*members.columns, component_expr))
    documents = shingle_sets.join(
        labelled.select("doc_id", "component").distinct(), "doc_id"
    )
    shingles = documents.selectExpr("* EXCEPT (shingles)", "explode(shingles) AS item")
    spans_components = "min(component) < max(component)"
    shared_shingles = with_group_aggregates(
        shingles, ["item"], {}, ["doc_id"], spans_components
    )
    shared_counts = shared_shingles.groupBy("doc_id", "n_shingles").count()
    candidates = shared_counts.where(
        f"100 * count >= {settings.min_percent} * n_shingles"
    )
    return materialize(labelled.join(candidates, "doc_id", "left_semi"))


def _build_cross_component_tiles(
    members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Build a tile for each block pair in a pool, skipping pairs within its largest component."""
    component_weights = members.groupBy("pool", "component").agg(
        *named_columns(weight="sum(weight)")
    )
    layout_aggs = named_columns(
        largest="max_by(component, struct(weight, component))",
        inner_blocks=f"ceil(max(weight) / {settings.block_shingles})",
        outer_blocks=f"ceil((sum(weight) - max(weight)) / {settings.block_shingles})",
    )
    pool_layouts = materialize(
        component_weights.groupBy("pool").agg(*layout_aggs).where("outer_blocks > 0")
    )
    with_blocks = join_lookup(
        members, pool_layouts, ["pool"], ["doc_id"], "inner"
    ).selectExpr(
        "*",
        "IF(component = largest, outer_blocks + pmod(xxhash64(doc_id), inner_blocks),"
        " pmod(xxhash64(doc_id), outer_blocks)) AS block",
        "outer_blocks + IF(component = largest, 0, inner_blocks) AS partners",
    )
    block_pair = "other -> shiftleft(least(block, other), 32) + greatest(block, other)"
    tile = f"explode(transform(sequence(0, partners - 1), {block_pair})) AS tile"
    return with_blocks.selectExpr("pool", "doc_id", tile)


def _verify_candidates(
    tiles: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges connecting the documents in each tile that meet the exact Jaccard threshold."""

    def find_edges(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        shingles = Ragged.from_lists(tile["shingles"].combine_chunks())
        overlaps = intersection_sizes(shingles)
        union_sizes = shingles.lengths[:, None] + shingles.lengths - overlaps
        components = DisjointSets(len(ids))
        components.union(
            *np.nonzero(
                np.triu(100 * overlaps >= settings.min_percent * union_sizes, 1)
            )
        )
        parents = min_id_in_set(ids, components)
        return pa.table(
            {"node": ids[ids != parents], "parent": parents[ids != parents]}
        )

    with_shingles = tiles.join(
        prevent_broadcast(shingle_sets.select("doc_id", "shingles")), "doc_id"
    )
    return with_shingles.groupBy("pool", "tile").applyInArrow(
        find_edges, "node bigint, parent bigint"
    )


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) from incidence matrix products."""
    order = np.argsort(sets.values)
    elements = sets.values[order]
    equals_previous = np.append(False, elements[1:] == elements[:-1])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
