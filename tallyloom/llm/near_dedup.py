"""Near-duplicate clustering using BagMinHash signatures, LSH banding, and exact multiset overlap verification.

Two texts share an edge if they fall in the same LSH bucket and their weighted Jaccard similarity meets the threshold.
Clusters are the connected components. Bucket sizes are not capped, and candidate pairs are never materialized:

1. Identical texts are collapsed into one node. Nodes that share a bucket are sorted by their smallest bucket
   representative (the minimum node id in a bucket) and partitioned into blocks of bounded size.
2. Each block is compared with itself and with the representatives of its nodes' buckets. This connects a group
   of highly similar texts of any size with linear work.
3. If a bucket still spans multiple components, nodes outside its largest component probe its other blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import ragged
from tallyloom.llm.bag_minhash import (
    ShingleBags,
    compute_lsh_buckets,
    build_shingle_bags,
    compute_signatures,
)
from tallyloom.llm.components import connected_components, with_component
from tallyloom.llm.documents import (
    doc_id,
    join_on_row_key,
    filter_kept_documents,
    row_key,
    small_arrow_batches,
    clean_text,
)
from tallyloom.llm.prefix_sums import with_offsets_by
from tallyloom.llm.words import BATCH_BYTES, all_but_spaces
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.sources.scratch import Materializer, materialize, scratch_tables

# Minimum size a text contributes to a block, which bounds the number of texts per block.
_MIN_SHINGLES = 500


class _OverlapIndex:
    """Index for exact multiset overlaps between the texts in a task. Stores only items shared by two or more texts."""

    def __init__(self, bags: list[ShingleBags]):
        self.sizes = np.concatenate([bag.totals() for bag in bags])
        item_ids, unique_items = pd.factorize(
            np.concatenate([bag.occurrences() for bag in bags])
        )
        is_shared = np.bincount(item_ids)[item_ids] > 1
        self.shared = ragged.segment_sums(is_shared.astype(np.int64), self.sizes)
        self._items, self._bounds = item_ids[is_shared], ragged.lengths_to_offsets(
            self.shared
        )
        self._holder = np.full(len(unique_items), -1, np.int32)

    def _similarity(
        self, text_idx: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return overlap / (self.sizes[text_idx] + self.sizes[candidates] - overlap)

    def upper_bound(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        return self._similarity(
            text_idx,
            candidates,
            np.minimum(self.shared[text_idx], self.shared[candidates]),
        )

    def exact(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        self._holder[
            self._items[self._bounds[text_idx] : self._bounds[text_idx + 1]]
        ] = text_idx
        candidate_items = self._items[
            ragged.concat_ranges(self._bounds[candidates], self.shared[candidates])
        ]
        overlap = ragged.segment_sums(
            (self._holder[candidate_items] == text_idx).astype(np.int32),
            self.shared[candidates],
        )
        return self._similarity(text_idx, candidates, overlap)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Words are split on whitespace and lowercased. With the default banding, the LSH false negative rate is
    1 in 17,000 for a pair exactly at the threshold, and 1 in four million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_shingles: int = 500_000
    is_in_word: np.ndarray = field(
        default_factory=all_but_spaces, repr=False, compare=False
    )

    def _bags(self, batch: pa.RecordBatch) -> ShingleBags:
        return build_shingle_bags(batch["text"], self.shingle_words, self.is_in_word)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with its shingle count and LSH buckets."""
        for batch in ragged.split_batches(batches, BATCH_BYTES, rows=512):
            bags = self._bags(batch)
            buckets = compute_lsh_buckets(
                compute_signatures(bags, self.bands * self.band_rows), self.bands
            )
            batch_with_size = batch.drop_columns("text").append_column(
                "size", pa.array(bags.totals())
            )
            yield batch_with_size.append_column("buckets", ragged.as_lists(buckets))

    def links(self, group: pa.Table) -> pa.Table:
        """Return a spanning forest of the edges from a block's own nodes (``is_host``) to each other and to probes."""
        group = group.sort_by([("is_host", "descending"), ("node", "ascending")])
        overlaps = _OverlapIndex(
            [
                self._bags(batch)
                for batch in ragged.split_batches(group.to_batches(), BATCH_BYTES)
            ]
        )
        buckets = ragged.as_matrix(group["buckets"]).T.copy()
        nodes = group["node"].to_numpy()
        num_block_nodes = group["is_host"].to_numpy().sum()
        roots = np.arange(len(nodes))
        for text_idx in np.flatnonzero(
            overlaps.shared / overlaps.sizes >= self.threshold
        ):
            candidates = np.flatnonzero(
                (
                    buckets[:, : min(text_idx, num_block_nodes)]
                    == buckets[:, [text_idx]]
                ).any(axis=0)
            )
            candidates = candidates[
                overlaps.upper_bound(text_idx, candidates) >= self.threshold
            ]
            batch_size = 8
            while len(candidates):
                candidate_batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                matched_roots = roots[
                    candidate_batch[
                        overlaps.exact(text_idx, candidate_batch) >= self.threshold
                    ]
                ]
                if len(matched_roots):
                    roots[np.isin(roots, [roots[text_idx], *matched_roots])] = min(
                        roots[text_idx], *matched_roots
                    )
                candidates = candidates[roots[candidates] != roots[text_idx]]
                batch_size = 4 * batch_size
        is_child = roots != np.arange(len(nodes))
        return pa.table({"a": nodes[is_child], "b": nodes[roots[is_child]]})


def _find_links_in_blocks(
    block_nodes: DataFrame,
    probes: DataFrame,
    node_texts: DataFrame,
    config: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Find edges in each ``block``, splitting its probes into roughly block-sized groups. ``probes`` must be materialized."""
    salt_counts = store(
        probes.groupBy("block").agg(
            F.ceil(F.sum("size") / config.block_shingles).alias("sittings")
        )
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("sittings", F.lit(1)) - 1))
    replicated_nodes = block_nodes.join(salt_counts, "block", "left").select(
        "node", "block", all_salts.alias("sitting"), F.lit(True).alias("is_host")
    )
    salted_probes = skew_aware_join(
        probes, salt_counts, ["block"], "inner", ["node"]
    ).select(
        "node",
        "block",
        F.pmod(F.xxhash64("node"), "sittings").alias("sitting"),
        F.lit(False).alias("is_host"),
    )
    comparison_rows = skew_aware_join(
        replicated_nodes.unionByName(salted_probes),
        node_texts,
        ["node"],
        "inner",
        ["block", "sitting"],
    )
    return comparison_rows.groupBy("block", "sitting").applyInArrow(
        lambda group: config.links(group), "a long, b long"
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, store: Materializer
) -> DataFrame:
    """Return members of buckets spanning multiple components and blocks, flagging those outside the largest component."""
    labeled_members = with_component(members, components)
    component_stats = labeled_members.groupBy("bucket", "component").agg(
        F.count("*").alias("nodes"),
        F.min("block").alias("first"),
        F.max("block").alias("last"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", "nodes").alias("largest"),
        F.expr("count(*) > 1 AND min(first) < max(last) AS is_open"),
    )
    unresolved = skew_aware_join(
        labeled_members,
        store(bucket_stats.where("is_open").drop("is_open")),
        ["bucket"],
        "inner",
        ["node"],
    )
    return store(
        unresolved.selectExpr(
            "bucket", "node", "block", "size", "component != largest AS is_outside"
        )
    )


def _plan_block_probes(unresolved: DataFrame, store: Materializer) -> DataFrame:
    """Return the blocks to probe for each node outside its bucket's largest component.

    For a pair of such nodes, only the one in the later block needs to probe the other.
    """
    bucket_blocks = unresolved.groupBy("bucket", "block").agg(
        F.bool_and("is_outside").alias("all_outside")
    )
    probe_nodes = unresolved.where("is_outside").selectExpr(
        "bucket", "node", "size", "block AS home"
    )
    candidate_probes = skew_aware_join(
        probe_nodes, store(bucket_blocks), ["bucket"], "inner", ["node"]
    )
    required_probes = candidate_probes.where(
        "block < home OR block > home AND NOT all_outside"
    )
    return store(required_probes.select("node", "block", "size").distinct())


def _cluster_texts(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    postings = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("nodes")
    )
    members = store(
        skew_aware_join(
            postings,
            store(buckets.where("nodes > 1").drop("nodes")),
            ["bucket"],
            "inner",
            ["node"],
        )
    )

    nodes_with_anchor = (
        members.groupBy("node").agg(F.min("leader").alias("anchor")).join(nodes, "node")
    )
    node_sizes = nodes_with_anchor.select(
        "node",
        "first.row_key",
        "anchor",
        F.greatest("size", F.lit(_MIN_SHINGLES)).alias("size"),
    )
    node_offsets = with_offsets_by(node_sizes, ["anchor", "node"], store)
    block_nodes = store(
        node_offsets.selectExpr(
            "node", "row_key", "size", f"offset DIV {config.block_shingles} AS block"
        )
    )
    unique_texts = (
        join_on_row_key(texts, block_nodes, "inner")
        .select("node", "row.text")
        .dropDuplicates(["node"])
    )
    node_texts = store(unique_texts.join(nodes.select("node", "buckets"), "node"))

    members = members.join(block_nodes.drop("row_key"), "node")
    representatives = members.selectExpr("leader AS node", "block").distinct()
    representatives = skew_aware_join(
        representatives,
        block_nodes.selectExpr("node", "size", "block AS home"),
        ["node"],
        "inner",
        ["block"],
    )
    probes = store(representatives.where("block != home"))
    components = connected_components(
        _find_links_in_blocks(block_nodes, probes, node_texts, config, store), store
    )

    unresolved = _find_unresolved_members(members, components, store)
    if unresolved.isEmpty():
        return components
    unresolved_nodes = unresolved.select("node", "block").distinct()
    edges = _find_links_in_blocks(
        unresolved_nodes,
        _plan_block_probes(unresolved, store),
        node_texts,
        config,
        store,
    )
    return connected_components(edges.union(components), store)


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``row_key``.

    ``class_id`` is the smallest id in the cluster. Exactly one row per cluster is kept, even if that id is
    duplicated. A null id is kept only if the cluster has no other id. Texts shorter than a shingle match only
    texts with the same words. Null, empty and blank texts form one cluster. Long texts are not truncated.
    """
    config = config or SimilarityConfig()
    texts = documents.select(doc_id(), row_key(), clean_text())
    schema = f"{texts.drop('text').schema.toDDL()}, size long, buckets array<long>"
    precedence = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key", "row_no"
    )
    with scratch_tables(documents.sparkSession) as store, small_arrow_batches(
        documents.sparkSession
    ):
        rows = store(
            texts.mapInArrow(config.sign, schema).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
        )
        rows = rows.withColumn("text_key", F.col("row_key.text"))
        nodes = store(
            rows.groupBy("text_key", "size", "buckets").agg(
                F.min("row_no").alias("node"),
                F.min(precedence).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        labeled_nodes = with_component(
            nodes, _cluster_texts(texts, nodes, config, store)
        )
        clusters = labeled_nodes.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("copies").alias("class_size")
        )
        clusters = clusters.where("class_size > 1").selectExpr(
            "component",
            "first.doc_id AS class_id",
            "first.row_no AS first_row",
            "class_size",
        )
        text_clusters = skew_aware_join(
            labeled_nodes.select("text_key", "component"),
            store(clusters),
            ["component"],
            "inner",
            ["text_key"],
        )
        return materialize(
            skew_aware_join(
                rows, store(text_clusters), ["text_key"], "left", ["row_no"]
            ).selectExpr(
                "doc_id",
                "coalesce(class_id, doc_id) AS class_id",
                "coalesce(class_size, 1) AS class_size",
                "coalesce(first_row, row_no) = row_no AS kept",
                "row_key",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all their original columns."""
    return filter_kept_documents(documents, find_near_duplicates(documents, config))
