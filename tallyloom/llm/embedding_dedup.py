"""Find near-duplicate vectors with a pivot-permutation index (Chavez, Figueroa and Navarro, 2008; Tellez et al., 2013).

Each vector is represented by its ranked nearest pivots and added to the inverted lists of the first few. Two vectors
in a list are candidates if they share enough pivots, and are linked if their exact cosine similarity meets the
threshold. Long lists are never truncated: they are split into blocks, and each pair of blocks is compared as a tile.
A tile returns one row per linked vector, not per pair, and a pair is counted only in the first list containing both.

A pivot's core is the set of vectors within half the threshold angle of it. By the triangle inequality, all pairs in a
core are linked, so a large cluster of near-duplicates is counted in linear time and needs no tiles of its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import ragged
from tallyloom.llm.components import connected_components, with_component
from tallyloom.llm.documents import fingerprint
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.sources.scratch import Materializer, materialize, scratch_tables

_MAX_BATCH_SCORES = 2**21
_NO_CORE = -1


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors of the same dimension to unit L2 norm in double precision."""
    matrix = ragged.as_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dims = pc.list_value_length(rows["embedding"]).to_numpy()
    return ((int(dim), rows.filter(dims == dim)) for dim in np.unique(dims))


def _count_overlaps(
    left: np.ndarray, right: np.ndarray, right_mask: np.ndarray | bool = True
) -> np.ndarray:
    """Count the values shared by each pair of left and right rows, including only those selected by ``right_mask``."""
    values, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    membership = np.zeros((len(values), len(right)), np.uint8)
    membership[inverse[len(left) :], np.arange(len(right))[:, None]] = right_mask
    return sum(membership[column] for column in inverse[: len(left)].T)


def _min_reachable_indices(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest index reachable from each node, given the adjacency matrix between ``left`` and ``right``."""
    labels = np.arange(num_nodes, dtype=np.int32)
    while True:
        new_labels = labels.copy()
        new_labels[left] = np.minimum(
            new_labels[left], np.where(adjacency, labels[right], num_nodes).min(axis=1)
        )
        new_labels[right] = np.minimum(
            new_labels[right],
            np.where(adjacency, labels[left, None], num_nodes).min(axis=0),
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]


@dataclass(frozen=True)
class PivotIndex:
    """Settings and operations for indexing and linking vectors.

    Pivots come from a sample of ``8 * sqrt(vectors)`` rows, capped at ``max_pivots``; only this sample is collected
    to the driver. Each vector is represented by its ``described_by`` nearest pivots and indexed under every
    combination of ``list_pivots`` out of the first ``listed_under``. For billions of vectors, using pairs out of eight
    gives far shorter lists than the default. A threshold well below 0.95 needs more lists for the same recall.
    """

    threshold: float = 0.95
    max_pivots: int = 16_384
    described_by: int = 16
    min_shared: int = 4
    listed_under: int = 4
    list_pivots: int = 1
    block_vectors: int = 1024

    def choose_pivots(self, vectors: DataFrame) -> dict[int, np.ndarray]:
        """Select pivots for each vector dimension.

        Pivots are chosen at least twice the threshold angle apart, since several within one duplicate cluster would
        split it at random. Each pivot is then replaced by the centroid of the sampled vectors linked to it.
        """
        num_vectors = max(vectors.count(), 1)
        sample_size = min(ceil(8 * sqrt(num_vectors)), self.max_pivots)
        sampled = vectors.filter(
            F.col("key.high") / 2.0**64 + 0.5 <= 2 * sample_size / num_vectors
        ).orderBy("key")
        pivots = {}
        for dim, sample in _group_by_dimension(
            sampled.limit(sample_size).select("embedding").toArrow()
        ):
            candidates = _l2_normalize(sample["embedding"]).astype(np.float32)
            num_pivots = 0
            centroids = np.zeros_like(candidates)
            for candidate in candidates:
                cosines = candidates[:num_pivots] @ candidate
                centroids[:num_pivots][cosines >= self.threshold] += candidate
                if not np.any(cosines > 2 * self.threshold**2 - 1):
                    candidates[num_pivots], centroids[num_pivots], num_pivots = (
                        candidate,
                        candidate,
                        num_pivots + 1,
                    )
            pivots[dim] = centroids[:num_pivots] / np.linalg.norm(
                centroids[:num_pivots], axis=1, keepdims=True
            )
        return pivots

    def _nearest(self, cosines: np.ndarray) -> np.ndarray:
        """Return each vector's nearest pivots in rank order. With too few pivots, all vectors get the same ranking."""
        if cosines.shape[1] <= self.described_by:
            return np.tile(
                np.arange(self.described_by, dtype=np.int32), (len(cosines), 1)
            )
        nearest = np.argpartition(-cosines, self.described_by, axis=1)[
            :, : self.described_by
        ]
        order = np.argsort(-np.take_along_axis(cosines, nearest, axis=1), axis=1)
        return np.take_along_axis(nearest, order, axis=1).astype(np.int32)

    def _cores(self, cosines: np.ndarray, dim: int) -> np.ndarray:
        """Return each vector's core id or ``_NO_CORE``, with a safety margin for float32 rounding error."""
        is_in_core = (
            cosines.max(axis=1) >= sqrt((1 + self.threshold) / 2) + (dim + 4) * 2**-23
        )
        return np.where(is_in_core, cosines.argmax(axis=1) | dim << 32, _NO_CORE)

    def _lists(self, nearest: np.ndarray, dim: int) -> np.ndarray:
        rank_combinations = list(
            combinations(range(self.listed_under), self.list_pivots)
        )
        return (
            ragged.splitmix64(nearest.astype(np.uint64) | dim << 32)[
                :, rank_combinations
            ]
            .sum(axis=2)
            .view(np.int64)
        )

    def describe(
        self, batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Add each vector's ``core``, its ``nearest`` pivots and its inverted ``lists``."""
        for dim, rows in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            pivot_matrix = pivots.get(dim, np.zeros((1, dim), np.float32))
            chunk_size = _MAX_BATCH_SCORES // max(pivot_matrix.shape) + 1
            for start in range(0, len(rows), chunk_size):
                chunk = rows.slice(start, chunk_size)
                cosines = (
                    _l2_normalize(chunk["embedding"]).astype(np.float32)
                    @ pivot_matrix.T
                )
                nearest = self._nearest(cosines)
                chunk = chunk.append_column("core", pa.array(self._cores(cosines, dim)))
                chunk = chunk.append_column("nearest", ragged.as_lists(nearest))
                yield chunk.append_column(
                    "lists", ragged.as_lists(self._lists(nearest, dim))
                )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``node`` with its linked row count and smallest reachable node within the tile."""
        tile = tile.sort_by("node")
        nodes, copies, block, core = (
            tile[name].to_numpy() for name in ("node", "copies", "block", "core")
        )
        left, right = (
            np.flatnonzero(block == tile[side][0].as_py())
            for side in ("left_block", "right_block")
        )
        if not len(left) or not len(right):
            return pa.table(
                {"node": nodes[:0], "links": nodes[:0], "reached": nodes[:0]}
            )
        vectors = _l2_normalize(tile["embedding"])
        nearest = ragged.as_matrix(tile["nearest"])
        list_ids = self._lists(nearest, vectors.shape[1])
        adjacency = _count_overlaps(nearest[left], nearest[right]) >= self.min_shared
        adjacency &= (
            _count_overlaps(
                list_ids[left],
                list_ids[right],
                list_ids[right] < tile["list"][0].as_py(),
            )
            == 0
        )
        adjacency &= (core[left, None] != core[right]) | (core[right] == _NO_CORE)
        if left[0] == right[0]:
            adjacency = np.triu(adjacency, 1)
        rows = np.flatnonzero(adjacency.any(axis=1))
        columns = np.flatnonzero(adjacency.any(axis=0))
        adjacency[np.ix_(rows, columns)] &= (
            vectors[left[rows]] @ vectors[right[columns]].T >= self.threshold
        )

        link_counts = np.zeros(len(nodes), np.int64)
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        min_reachable = nodes[
            _min_reachable_indices(adjacency, left, right, len(nodes))
        ]
        return pa.table(
            {"node": nodes, "links": link_counts, "reached": min_reachable}
        ).filter(link_counts > 0)


def _is_valid_vector(vector: Column) -> Column:
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    infinity = float("inf")
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return (
        has_no_nulls
        & (min_value > -infinity)
        & (max_value < infinity)
        & ((min_value < 0) | (max_value > 0))
    )


def _described(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    pivots = index.choose_pivots(vectors)
    projected = vectors.select("node", "copies", "embedding")
    schema = (
        f"{projected.schema.toDDL()}, core long, nearest array<int>, lists array<long>"
    )
    return projected.mapInArrow(lambda batches: index.describe(batches, pivots), schema)


def _find_core_links(indexed_vectors: DataFrame, store: Materializer) -> DataFrame:
    members = indexed_vectors.filter(F.col("core") != _NO_CORE).select(
        "core", "node", "copies"
    )
    cores = store(
        members.groupBy("core").agg(
            F.sum("copies").alias("rows"), F.min("node").alias("reached")
        )
    )
    return skew_aware_join(members, cores, ["core"], "inner", ["node"]).selectExpr(
        "node", "rows - copies AS links", "reached"
    )


def _find_tile_links(
    indexed_vectors: DataFrame, index: PivotIndex, store: Materializer
) -> DataFrame:
    """Find links by comparing pairs of blocks within each inverted list.

    A long list is split into ``outer`` blocks followed by ``inner`` blocks, which hold its largest core and need not
    be compared with each other. Both kinds are similar in size, so skewed lists produce normally sized tiles.
    """
    entries = indexed_vectors.withColumn("list", F.explode("lists")).drop("lists")
    largest_core = F.max(F.when(F.col("core") != _NO_CORE, F.struct("count", "core")))
    core_counts = entries.groupBy("list", "core").count()
    list_stats = core_counts.groupBy("list").agg(
        F.sum("count").alias("n"), largest_core.alias("main")
    )
    core_size = F.coalesce("main.count", F.lit(0))
    min_block_size = ceil(index.block_vectors / 8)
    num_outside_core = F.col("n") - core_size
    inner_block_size = F.least(
        F.greatest(num_outside_core, F.lit(min_block_size)), F.lit(index.block_vectors)
    )
    long_lists = list_stats.filter(
        (F.col("n") > index.block_vectors) | (core_size > inner_block_size)
    ).select(
        "list",
        F.col("main.core").alias("main_core"),
        F.ceil(num_outside_core / index.block_vectors).alias("outer"),
        F.ceil(core_size / inner_block_size).alias("inner"),
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    node_hash = F.xxhash64("node")
    is_inner = F.col("core") == F.col("main_core")
    num_partners = F.when(is_inner, num_outer).otherwise(num_outer + num_inner)
    return (
        skew_aware_join(entries, store(long_lists), ["list"], "left", ["node"])
        .fillna({"outer": 1, "inner": 0})
        .withColumn(
            "block",
            F.when(is_inner, num_outer + F.pmod(node_hash, num_inner)).otherwise(
                F.pmod(node_hash, num_outer)
            ),
        )
        .withColumn(
            "partner",
            F.explode(F.when(num_partners > 0, F.sequence(F.lit(0), num_partners - 1))),
        )
        .withColumns(
            {
                "left_block": F.least("block", "partner"),
                "right_block": F.greatest("block", "partner"),
            }
        )
        .drop("main_core", "outer", "inner", "partner")
        .groupBy("list", "left_block", "right_block")
        .applyInArrow(
            lambda tile: index.verify(tile), "node long, links long, reached long"
        )
    )


def find_similar_vectors(
    embeddings: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` is the number of other rows linked directly. ``component_id`` is the smallest id in the connected
    component, and rows with that id are kept. Identical vectors are linked to each other and indexed only once.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. ``component_id`` is null only if every id in the component is null.
    """
    vector = F.col("embedding")
    key = F.when(_is_valid_vector(vector), fingerprint(vector))
    keyed = embeddings.select(F.col("vec_id").cast("long"), vector, key.alias("key"))
    deduplicated = (
        keyed.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.first(vector).alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    with scratch_tables(embeddings.sparkSession) as store:
        vectors = store(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        indexed_vectors = store(_described(vectors, index))
        links = store(
            _find_tile_links(indexed_vectors, index, store).unionByName(
                _find_core_links(indexed_vectors, store)
            )
        )
        components = connected_components(
            links.selectExpr("node AS a", "reached AS b"), store
        )
        with_link_counts = vectors.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        linked = with_link_counts.selectExpr(
            "node", "key", "first_id", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        linked = store(with_component(linked.filter("n_links > 0"), components))
        component_ids = store(
            linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
        )
        by_key = store(
            skew_aware_join(
                linked, component_ids, ["component"], "inner", ["node"]
            ).select("key", "n_links", "component_id")
        )
        labelled = skew_aware_join(
            keyed, by_key, ["key"], "left", ["vec_id"]
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return materialize(
            labelled.withColumn("kept", F.expr("vec_id <=> component_id"))
        )
