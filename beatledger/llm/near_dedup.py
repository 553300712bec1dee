"""Cluster near-duplicate documents without enumerating all pairs in an LSH bucket.

1. Documents with identical shingle sets collapse into one node, and SuperMinHash bands assign the nodes to buckets.
2. The lowest node ID in a bucket is its hub. Each node is compared with its most frequent hub and with the other nodes
   assigned to that hub. This merges most near-duplicates in linear time, regardless of cluster size.
3. A bucket is open while it spans multiple components. Its nodes are pruned if too few of their shingles occur in any
   other component, as with texts that only share boilerplate. The rest are compared in block pairs of bounded size.
   A large group is first compared against a few anchor blocks, in linear time, then re-evaluated with more anchors.

Every edge is verified on the full shingle sets, and matching nodes that share a bucket always end up in one cluster.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.llm.minhash import SimilarityConfig, HashSets
from beatledger.llm.text_blocks import TextBlock, counts_to_bounds, split_batches
from beatledger.operators.components import connected_components, relabel
from beatledger.operators.execution import broadcast_if_small, materialize

BLOCK_SHINGLES = 2**19

# Fixed per-node overhead, in shingles. It limits the number of very short texts in a block pair.
_NODE_WEIGHT = 256
_EXPANSION_FACTOR = 8
_FINGERPRINT_COLUMNS = ["sum", "scrambled_sum"]


def group_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest ID reachable through whole-document matches, and a row is kept if that is its own
    ID. Null texts and texts with no words never match. Null IDs sort last. Rows that share an ID are each evaluated on
    their own text, so exact duplicate rows get the same result. Other columns are ignored, and empty input returns no
    rows. A task holds about twice ``block_shingles`` shingles at a time; this setting does not affect the result.
    """
    return _with_representatives(documents, config, block_shingles).select(
        "key.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` cluster, even with duplicate IDs.

    Texts with no words belong to no cluster and are all kept.
    """
    duplicate_keys = materialize(
        _with_representatives(documents, config, block_shingles)
        .filter(F.col("n_shingles") > 0)
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    keyed_documents = documents.select(F.struct("*").alias("row"), _build_row_key())
    unique_documents = keyed_documents.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "left_anti"
    )
    repeated_representatives = duplicate_keys.filter("leads").select("key")
    if repeated_representatives.isEmpty():
        return unique_documents.select("row.*")
    return unique_documents.unionByName(
        keyed_documents.join(
            broadcast_if_small(repeated_representatives), "key"
        ).dropDuplicates(["key"])
    ).select("row.*")


def _build_row_key() -> Column:
    """Build a sortable row key that handles null and duplicate IDs, using the text hash as a tiebreaker."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id, F.xxhash64("text").alias("tie")
    ).alias("key")


def _with_representatives(
    documents: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader``, the minimum key in its cluster."""
    texts = documents.select(_build_row_key(), "text")
    sketches = materialize(_compute_sketches(texts, config))
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy(
            *_FINGERPRINT_COLUMNS,
            F.least(F.col("n_shingles") + _NODE_WEIGHT, F.lit(block_shingles)).alias(
                "weight"
            ),
        )
        .agg(F.min("key").alias("key"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = materialize(_find_candidates(nodes))
    matcher = _ExactMatcher(texts, candidates, config, block_shingles)

    component_mappings = [matcher.merge(_group_by_hub(candidates), anchors=1)[0]]
    anchors = 1
    is_complete = False
    while not is_complete:
        candidates = relabel(candidates, "component", component_mappings[-1])
        anchors = anchors * _EXPANSION_FACTOR
        unresolved = matcher.able_to_link(_in_open_buckets(candidates))
        component_mapping, is_complete = matcher.merge(
            _group_by_heaviest_component(unresolved), anchors
        )
        candidates = candidates.join(unresolved, "node", "left_semi")
        component_mappings.append(component_mapping)

    singletons = nodes.select(
        *_FINGERPRINT_COLUMNS, "key", F.col("node").alias("component")
    )
    clustered = materialize(
        reduce(
            lambda df, mapping: relabel(df, "component", mapping),
            component_mappings,
            singletons,
        )
    )
    representatives = materialize(
        clustered.groupBy("component").agg(F.min("key").alias("leader"))
    )
    return sketches.join(
        clustered.drop("key").join(representatives, "component"),
        _FINGERPRINT_COLUMNS,
        "left",
    ).select("key", "n_shingles", F.coalesce("leader", "key").alias("leader"))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = config.shingle_sets(TextBlock(batch["text"]))
            columns = [
                batch["key"],
                np.diff(sets.bounds),
                *sets.fingerprints(),
                _matrix_to_list_array(config.bands(sets)),
            ]
            yield pa.record_batch(
                columns, ["key", "n_shingles", *_FINGERPRINT_COLUMNS, "buckets"]
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_partition,
        f"key {key_type}, n_shingles long, sum long, scrambled_sum long, buckets array<long>",
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share ``buckets``, each in its own ``component`` and with its most frequent ``hub``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    # Materialize so that adaptive query execution can split skewed buckets in the join.
    shared_buckets = materialize(hubs.filter(F.col("size") > 1).drop("size"))
    return (
        members.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.mode(F.nullif("hub", "node"), True).alias("hub"),
        )
        .join(nodes.select("node", "key", "weight"), "node")
        .withColumn("component", F.col("node"))
    )


def _group_by_hub(candidates: DataFrame) -> DataFrame:
    """Build one comparison group per hub, marking the nodes assigned to it as ``core``."""
    assigned_nodes = candidates.filter(F.col("hub").isNotNull())
    hubs = candidates.join(
        assigned_nodes.select(F.col("hub").alias("node")).distinct(), "node"
    )
    member_columns = ["node", "component", "weight"]
    return assigned_nodes.select(
        *member_columns, F.col("hub").alias("group"), F.lit(True).alias("core")
    ).union(hubs.select(*member_columns, "node", F.lit(False)))


def _in_open_buckets(candidates: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another component.

    ``meets`` holds the minimum component ID of each such bucket.
    """
    members = materialize(
        candidates.select(
            "node", "component", "weight", F.explode("buckets").alias("bucket")
        )
    )
    component_ranges = members.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("greatest")
    )
    open_buckets = materialize(
        component_ranges.filter(F.col("least") < F.col("greatest"))
    )
    return materialize(
        members.join(open_buckets, "bucket")
        .groupBy("node", "component", "weight")
        .agg(F.collect_set("least").alias("meets"))
    )


def _group_by_heaviest_component(unresolved: DataFrame) -> DataFrame:
    """Group the nodes connected by open buckets, marking each group's highest-weight component as ``core``."""
    edges = unresolved.select(
        F.col("component").alias("a"), F.explode("meets").alias("b")
    ).distinct()
    initial_groups = unresolved.select(
        "node", "component", "weight", F.col("component").alias("group")
    )
    members = materialize(relabel(initial_groups, "group", connected_components(edges)))
    weights = members.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
    heaviest = materialize(
        weights.groupBy("group").agg(F.max_by("component", "weight").alias("heaviest"))
    )
    return members.join(heaviest, "group").withColumn(
        "core", F.col("component") == F.col("heaviest")
    )


class _ExactMatcher:
    """Exact Jaccard verification on the candidates' full shingle sets, computed in a second scan of the texts."""

    def __init__(
        self,
        texts: DataFrame,
        candidates: DataFrame,
        config: SimilarityConfig,
        block_shingles: int,
    ):
        def shingle_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = config.shingle_sets(TextBlock(batch["text"]))
                shingles = pa.ListArray.from_arrays(
                    sets.bounds.astype(np.int32), sets.hashes.view(np.int64)
                )
                bands = _matrix_to_list_array(config.bands(sets))
                yield pa.record_batch(
                    {"node": batch["node"], "shingles": shingles, "bands": bands}
                )

        self._likeness = config
        self._block_shingles = block_shingles
        self._sets = materialize(
            texts.join(broadcast_if_small(candidates.select("key", "node")), "key")
            .drop("key")
            .mapInArrow(
                shingle_partition, "node long, shingles array<long>, bands array<long>"
            )
            .dropDuplicates(["node"])
        )

    def able_to_link(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share enough shingles with other components in ``nodes`` to possibly match."""
        node_shingles = self._sets.join(
            broadcast_if_small(nodes.select("node", "component")), "node"
        ).select(
            "node",
            "component",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        shingle_flags = node_shingles.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("crosses")
        )
        eligible = (
            node_shingles.join(
                materialize(shingle_flags.filter("crosses").select("shingle")),
                "shingle",
            )
            .groupBy("node", "size")
            .count()
            .filter(
                100 * F.col("count")
                >= self._likeness.percent * F.col("size").cast("long")
            )
        )
        return materialize(nodes.join(eligible, "node", "left_semi"))

    def merge(self, members: DataFrame, anchors: int) -> tuple[DataFrame, bool]:
        """Merge the components within each ``group`` along edges with at least one endpoint outside its ``core``.

        Core and non-core nodes are hashed into separate blocks, and the first ``anchors`` non-core blocks are compared
        with every other block. Return the component mapping and whether every non-core block was an anchor, in which
        case no edges remain to be found.
        """
        config, is_core = self._likeness, F.col("core")

        def compare_blocks(block_pair: pa.Table) -> pa.Table:
            shingles = block_pair["shingles"].combine_chunks()
            bands = block_pair["bands"].combine_chunks()
            sets = HashSets(
                shingles.flatten().to_numpy(),
                counts_to_bounds(shingles.value_lengths().to_numpy()),
            )
            buckets = bands.flatten().to_numpy().reshape(len(bands), -1)
            edges = config.spanning_links(
                sets, buckets, block_pair["component"].to_numpy()
            )
            return pa.table(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

        def count_blocks(condition: Column) -> Column:
            return F.ceil(
                F.sum(F.when(condition, F.col("weight"))) / self._block_shingles
            )

        members = materialize(members)
        group_blocks = members.groupBy("group").agg(
            count_blocks(~is_core).alias("outer"), count_blocks(is_core).alias("inner")
        )
        block_counts = materialize(group_blocks.dropna())
        n_non_core = F.col("outer")
        n_core = F.col("inner")
        node_hash = F.xxhash64("node")
        block_id = F.when(is_core, n_non_core + F.pmod(node_hash, n_core)).otherwise(
            F.pmod(node_hash, n_non_core)
        )
        n_anchors = F.least(n_non_core, F.lit(anchors))
        n_to_compare = (
            F.when(block_id < n_anchors, n_non_core + n_core)
            .otherwise(n_anchors)
            .alias("to_meet")
        )
        assignments = members.join(block_counts, "group").select(
            "node", "component", "group", block_id.alias("block"), n_to_compare
        )
        other_blocks = F.array_remove(
            F.sequence(F.lit(0), F.col("to_meet") - 1), F.col("block")
        )
        edges = (
            self._sets.join(broadcast_if_small(materialize(assignments)), "node")
            .withColumn("other", F.explode(other_blocks))
            .withColumns(
                {
                    "block": F.least("block", "other"),
                    "other": F.greatest("block", "other"),
                }
            )
            .groupBy("group", "block", "other")
            .applyInArrow(compare_blocks, "a long, b long")
        )
        return (
            connected_components(edges),
            block_counts.filter(n_non_core > anchors).isEmpty(),
        )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
