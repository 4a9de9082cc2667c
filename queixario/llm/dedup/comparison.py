"""Exhaustive comparison of the candidate documents in each forest node, in groups sized to fit one task.

Instead of emitting every similar pair, a group links each member to the minimum id in its connected component
within that group. This preserves connectivity with at most one row per member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from queixario.llm.batches.arrays import ragged_indices, iter_rows
from queixario.llm.batches.tasks import split_batch, map_chunks
from queixario.llm.dedup.chosen_path import Forest
from queixario.llm.dedup.shingles import cluster_by_jaccard, build_shingle_sets
from queixario.operators.columns import union_by_name
from queixario.operators.joins import join_lookup
from queixario.storage.scratch import Scratch

_LINK_SCHEMA = pa.schema(
    [
        ("group", pa.int64()),
        ("doc_id", pa.int64()),
        ("hub", pa.int64()),
        ("meets_pivot", pa.bool_()),
    ]
)
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class CandidateVerifier:
    """Verify near-duplicate candidates by exact Jaccard similarity.

    `texts` is a materialised table of (doc_id, n_shingles, text). `group_weight` is the approximate maximum
    weight of a comparison group.
    """

    texts: DataFrame
    shingle_words: int
    similarity: Fraction
    group_weight: int
    scratch: Scratch

    def hubs(self, forest: Forest) -> DataFrame:
        """Return each document with a match in its nodes, and its `hubs`: the minimum connected id in each group.

        Connectivity in oversized nodes is exact, but avoids an all-pairs comparison. Each cluster of oversized
        nodes (`crowd`) is split into blocks, and its most representative member, the pivot, is added to every
        block. Members connected to the pivot need no further comparison with each other, so only the
        remaining members are compared against every block.
        """
        groups = self._leaf_groups(forest.leaves)
        link_dfs = []
        if forest.crowded is not None:
            members = self._in_blocks(self._able_to_link(self._crowds(forest.crowded)))
            link_dfs.append(self.scratch.store(self._compared(_with_pivots(members))))
            multi_block = members.filter("blocks > 1").join(
                link_dfs[0].filter("meets_pivot"), ["group", "doc_id"], "left"
            )
            groups = groups.union(
                self._tiles(
                    self.scratch.store(multi_block.withColumn("open", isnull("hub")))
                )
            )
        link_dfs.append(self._compared(groups.withColumn("is_pivot", lit(False))))
        return (
            union_by_name(link_dfs)
            .groupBy("doc_id")
            .agg(collect_set("hub").alias("hubs"))
        )

    def _leaf_groups(self, leaves: DataFrame) -> DataFrame:
        """Group leaves by their minimum doc id, since the trees produce the same candidates many times."""
        nodes = leaves.filter("doc_id = home").select("node", "home", "node_weight")
        running_weight = F.sum("node_weight").over(
            Window.partitionBy("home").orderBy("node")
        )
        groups = nodes.select(
            "node",
            xxhash64("home", -ceil(running_weight / self.group_weight)).alias("group"),
        )
        return leaves.join(groups, "node").select("group", "doc_id").distinct()

    def _crowds(self, oversized: DataFrame) -> DataFrame:
        """Merge overlapping nodes into clusters, as one set of duplicates fills a node on every path of every tree."""
        node_min_ids = oversized.groupBy("doc_id").agg(
            F.min("home").alias("least"), collect_set("home").alias("homes")
        )
        clusters = (
            node_min_ids.withColumn("home", explode("homes"))
            .groupBy("home")
            .agg(F.min("least").alias("crowd"))
        )
        members = join_lookup(oversized, self.scratch.store(clusters), ["home"]).join(
            self.texts.drop("text"), "doc_id"
        )
        return self.scratch.store(
            members.select("crowd", "doc_id", "weight", "n_shingles").distinct()
        )

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Prune documents with too many unique shingles to reach the threshold with any member of their cluster."""
        texts = self.texts.join(members, "doc_id", "left_semi")
        shingles = map_chunks(
            texts,
            partial(_explode_shingles, self.shingle_words),
            "doc_id long, shingle long",
        )
        doc_frequencies = shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("holders")
        )
        unique_counts = (
            doc_frequencies.filter("holders = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("own"))
        )

        size = col("n_shingles")
        n_shared = col("n_shingles") - coalesce("own", lit(0))
        numerator, denominator = self.similarity.as_integer_ratio()
        return self.scratch.store(
            self._with_totals(members, smallest=F.min("n_shingles"))
            .join(unique_counts, "doc_id", "left")
            .filter(
                n_shared * denominator
                >= numerator * (size + greatest("smallest", n_shared) - n_shared)
            )
            .select("crowd", "doc_id", "weight", (1 - n_shared / size).alias("oddness"))
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        pivot = F.min(struct("oddness", "doc_id"))["doc_id"]
        members = self._with_totals(
            members, pivot=pivot, blocks=self._blocks(col("weight"))
        )
        return members.withColumn(
            "group", xxhash64("crowd", pmod(xxhash64("doc_id"), "blocks"))
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Create a group per block pair with at least one unresolved (`open`) block. Those are numbered first."""
        is_unresolved = col("open")
        unresolved_blocks = col("open_blocks")
        doc_hash = xxhash64("doc_id")
        members = self._with_totals(
            members,
            open_blocks=self._blocks(when(is_unresolved, col("weight")).otherwise(0)),
            settled_blocks=self._blocks(
                when(is_unresolved, 0).otherwise(col("weight"))
            ),
        )
        block = when(is_unresolved, pmod(doc_hash, unresolved_blocks)).otherwise(
            unresolved_blocks + pmod(doc_hash, "settled_blocks")
        )
        n_paired_blocks = unresolved_blocks + when(
            is_unresolved, col("settled_blocks")
        ).otherwise(0)
        return (
            members.filter(unresolved_blocks > 0)
            .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
            .select(
                xxhash64(
                    "crowd", least(block, "other"), greatest(block, "other")
                ).alias("group"),
                "doc_id",
            )
        )

    def _with_totals(self, members: DataFrame, **aggregates: Column) -> DataFrame:
        cluster_stats = members.groupBy("crowd").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return join_lookup(members, self.scratch.store(cluster_stats), ["crowd"])

    def _blocks(self, weight: Column) -> Column:
        return ceil(2 * F.sum(weight) / self.group_weight)

    def _compared(self, members: DataFrame) -> DataFrame:
        groups = members.join(self.texts.hint("merge"), "doc_id").select(
            "group", "is_pivot", "doc_id", "text"
        )
        groups = groups.repartition("group").sortWithinPartitions(
            "group", desc("is_pivot"), "doc_id"
        )
        compare = partial(_compare_groups, self.shingle_words, self.similarity)
        return groups.mapInArrow(
            compare, "group long, doc_id long, hub long, meets_pivot boolean"
        )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Assign each member to its block's group, and replicate each pivot to every block in its cluster."""
    is_pivot = col("doc_id") == col("pivot")
    all_blocks = transform(
        sequence(lit(0), col("blocks") - 1), lambda block: xxhash64("crowd", block)
    )
    groups = when(is_pivot, all_blocks).otherwise(array("group"))
    return members.select(
        explode(groups).alias("group"), "doc_id", is_pivot.alias("is_pivot")
    )


def _explode_shingles(shingle_words: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    hashes, offsets = build_shingle_sets(chunk["text"], shingle_words)
    row_indices, _ = ragged_indices(np.diff(offsets))
    return pa.record_batch(
        {"doc_id": chunk["doc_id"].take(row_indices), "shingle": hashes.view(np.int64)}
    )


def _compare_groups(
    shingle_words: int, similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for chunk in split_batch(batch):
                shingle_sets = iter_rows(
                    *build_shingle_sets(chunk["text"], shingle_words)
                )
                yield from zip(
                    chunk["group"].to_pylist(),
                    chunk["doc_id"].to_pylist(),
                    shingle_sets,
                )

    def iter_links() -> Iterator[tuple[int, int, int, bool]]:
        for group, rows in groupby(iter_members(), itemgetter(0)):
            _, doc_ids, shingle_sets = zip(*rows)
            labels = cluster_by_jaccard(shingle_sets, similarity)
            min_ids = np.array(doc_ids)
            np.minimum.at(min_ids, labels, doc_ids)
            for index in np.flatnonzero(np.bincount(labels)[labels] > 1):
                yield group, doc_ids[index], min_ids[labels[index]], labels[index] == 0

    links = iter_links()
    while link_batch := list(islice(links, _LINKS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*link_batch)], _LINK_SCHEMA
        )
