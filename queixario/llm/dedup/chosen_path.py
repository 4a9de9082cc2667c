"""Tree construction for the chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Every document starts at the root of every tree. Each node samples `1 / similarity` MinHash signature positions
on average, and has one child per distinct value at each sampled position. A pair at the threshold therefore
shares one child on average, while less similar pairs are quickly separated.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sequence

from queixario.llm.batches.arrays import (
    ragged_indices,
    from_binary_array,
    from_list_array,
    mix64,
)
from queixario.llm.batches.tasks import map_chunks
from queixario.storage.scratch import Scratch

SIGNATURE_LENGTH = 128

# Levels to descend between node size checks. Each check costs a shuffle, while an extra level is nearly free.
_STRIDES = (4, 4)


@dataclass(frozen=True)
class Forest:
    """Node memberships as (node, doc_id, weight, node_weight, home), where `home` is the node's minimum doc id."""

    leaves: DataFrame
    crowded: DataFrame | None

    def members(self) -> DataFrame:
        return self.leaves if self.crowded is None else self.leaves.union(self.crowded)


def required_tree_count(similarity: float, recall: float) -> int:
    """Return the tree count needed for a pair at the threshold to share a last-level node with probability `recall`."""
    match_counts = np.arange(SIGNATURE_LENGTH + 1)
    binomial_coeffs = np.array(
        [math.comb(SIGNATURE_LENGTH, k) for k in match_counts], float
    )
    match_probs = (
        binomial_coeffs
        * similarity**match_counts
        * (1 - similarity) ** (SIGNATURE_LENGTH - match_counts)
    )
    extra_child_prob, min_children = math.modf(1 / similarity)
    survival_probs = np.ones(SIGNATURE_LENGTH + 1)
    for _ in range(sum(_STRIDES)):
        miss_probs = 1 - survival_probs * match_counts / SIGNATURE_LENGTH
        survival_probs = 1 - miss_probs**min_children * (
            1 - extra_child_prob + extra_child_prob * miss_probs
        )
    return next(
        n_trees
        for n_trees in count(1)
        if match_probs @ (1 - survival_probs) ** n_trees <= 1 - recall
    )


def build_forest(
    sketches: DataFrame,
    similarity: float,
    recall: float,
    leaf_weight: int,
    scratch: Scratch,
) -> Forest:
    """Split materialised rows of (doc_id, weight, tokens) into nodes with a total weight of at most `leaf_weight`.

    Single-document nodes are dropped. Nodes still over the limit at the last level are returned in
    `Forest.crowded`: their members are so similar that more levels would be unlikely to separate them.
    """
    sketches = sketches.select("doc_id", "weight", "tokens")
    active = sketches.withColumn(
        "nodes",
        sequence(lit(1).cast("long"), lit(required_tree_count(similarity, recall))),
    )
    leaves = None
    for levels in _STRIDES:
        descend = partial(_assign_child_nodes, levels, 1 / similarity)
        assignments = scratch.store(
            map_chunks(active, descend, "node long, doc_id long, weight int")
        )
        node_stats = assignments.groupBy("node").agg(
            F.sum("weight").alias("node_weight"),
            F.min("doc_id").alias("home"),
            F.max("doc_id").alias("last"),
        )
        # Materialise first so that Spark can split the skewed join when one node holds much of the corpus.
        multi_doc_nodes = scratch.store(node_stats.filter("home < last").drop("last"))
        members = scratch.store(assignments.join(multi_doc_nodes.hint("merge"), "node"))
        scratch.release(assignments)

        is_leaf = col("node_weight") <= leaf_weight
        leaves = (
            members.filter(is_leaf)
            if leaves is None
            else leaves.union(members.filter(is_leaf))
        )
        oversized = members.filter(~is_leaf)
        if oversized.count() == 0:
            return Forest(leaves, None)
        nodes_to_split = oversized.groupBy("doc_id").agg(
            collect_list("node").alias("nodes")
        )
        active = sketches.join(nodes_to_split.hint("merge"), "doc_id")
    return Forest(leaves, oversized)


def _assign_child_nodes(
    levels: int, branching: float, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    signatures = from_binary_array(chunk["tokens"], np.uint32).reshape(
        -1, SIGNATURE_LENGTH
    )
    nodes, offsets = from_list_array(chunk["nodes"])
    row_indices, _ = ragged_indices(np.diff(offsets))
    for _ in range(levels):
        node_hashes = mix64(nodes)
        parent_indices, child_indices = ragged_indices(
            (branching + node_hashes / 2**64).astype(np.int64)
        )
        branch_hashes, row_indices = (
            mix64(node_hashes[parent_indices] ^ mix64(child_indices)),
            row_indices[parent_indices],
        )
        nodes = mix64(
            branch_hashes ^ signatures[row_indices, branch_hashes % SIGNATURE_LENGTH]
        )
    doc_columns = {name: chunk[name].take(row_indices) for name in ("doc_id", "weight")}
    return pa.record_batch({"node": nodes.view(np.int64), **doc_columns})
