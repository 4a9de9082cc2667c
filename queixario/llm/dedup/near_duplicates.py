"""Detect and remove exact and near-duplicate documents."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    floor,
    least,
    lit,
    row_number,
    size,
)

from queixario.llm.batches.arrays import to_binary_array
from queixario.llm.batches.tasks import map_chunks
from queixario.llm.corpus import DOC_KEY, doc_key_columns, unique_column_name
from queixario.llm.dedup import chosen_path
from queixario.llm.dedup.comparison import CandidateVerifier
from queixario.llm.dedup.shingles import (
    compute_fingerprints,
    compute_minhash_signatures,
    build_shingle_sets,
)
from queixario.operators.components import find_connected_components
from queixario.operators.dedup import keep_first
from queixario.storage.scratch import Scratch, materialised, shuffles_released

_SKETCH_SCHEMA = (
    "doc_id long, tag int, n_shingles long, set_high long, set_low long, tokens binary"
)
_FINGERPRINT_COLUMNS = ["set_high", "set_low"]
_SHINGLES_PER_WEIGHT = 1024
_LEAVES_PER_GROUP = 2


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    leaf_weight: int = 512,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least `similarity`.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected
    component) and `kept` (whether `doc_id` equals `component_id`).

    Identical shingle sets are deduplicated first. One document per set enters a chosen-path join, and every link
    is verified on the full sets. `recall` is the worst-case probability of finding a link, which applies to a pair
    exactly at the threshold in a dense cluster. `leaf_weight` is the maximum weight of a node compared in one
    task, where each document has a weight of 1, plus 1 for every 1,024 shingles.

    Null, empty and blank texts have no shingles and never match. There is no limit on text length. Rows that
    share an id are treated as one document, represented by a deterministically chosen text. Each row with a
    null id is returned unlinked and kept, with a null `component_id`. Other columns are ignored.
    """
    if not (
        0.5 <= similarity <= 1
        and 0 < recall < 1
        and shingle_words >= 1
        and leaf_weight >= 2
    ):
        raise ValueError(
            "Expected 0.5 <= similarity <= 1, 0 < recall < 1, shingle_words >= 1 and leaf_weight >= 2"
        )
    _, tag = doc_key_columns()
    texts = docs.select(col("doc_id").cast("long"), tag, col("text").cast("string"))
    build_sketches = partial(
        map_chunks,
        function=partial(_compute_sketches, shingle_words),
        schema=_SKETCH_SCHEMA,
    )
    with shuffles_released(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        sketches = _with_canonical_ids(
            build_sketches(texts.filter("doc_id IS NOT NULL")), scratch
        )
        weight = least(
            1 + floor(col("n_shingles") / _SHINGLES_PER_WEIGHT), lit(leaf_weight // 2)
        )
        canonical_docs = sketches.filter(
            "doc_id = original AND n_shingles > 0"
        ).withColumn("weight", weight.cast("int"))
        forest = chosen_path.build_forest(
            canonical_docs, similarity, recall, leaf_weight, scratch
        )

        candidates = canonical_docs.select(*DOC_KEY, "n_shingles").join(
            forest.members().hint("merge"), "doc_id", "left_semi"
        )
        candidates = texts.join(candidates.hint("merge"), list(DOC_KEY)).dropDuplicates(
            list(DOC_KEY)
        )
        threshold = Fraction(similarity).limit_denominator(10**6)
        verifier = CandidateVerifier(
            scratch.store(candidates),
            shingle_words,
            threshold,
            _LEAVES_PER_GROUP * leaf_weight,
            scratch,
        )
        components = _find_components(scratch.store(verifier.hubs(forest)))

        grouped = sketches.join(
            components.withColumnRenamed("doc_id", "original").hint("merge"),
            "original",
            "left",
        )
        grouped = grouped.select(
            "doc_id", "n_shingles", coalesce("least", "original").alias("component_id")
        )
        null_id_docs = build_sketches(texts.filter("doc_id IS NULL")).select(
            "doc_id", "n_shingles", "doc_id"
        )
        return materialised(
            grouped.union(null_id_docs).withColumn(
                "kept", equal_null("doc_id", "component_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum id in each group from `find_near_duplicate_groups`.

    Among rows that share an id, only the representative row can be kept. Rows with a null id or no words are kept.
    """
    kept_ids = (
        find_near_duplicate_groups(docs, similarity, shingle_words)
        .filter("kept")
        .select("doc_id")
    )
    kept_docs = docs.join(
        kept_ids.hint("merge"), docs["doc_id"] == kept_ids["doc_id"], "left_semi"
    )
    (_, tag), rank_col = doc_key_columns(), unique_column_name(docs, "_place")
    kept_docs = kept_docs.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy(tag))
    )
    return (
        kept_docs.filter(col(rank_col) == 1)
        .drop(rank_col)
        .union(docs.filter("doc_id IS NULL"))
    )


def _compute_sketches(shingle_words: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    hashes, offsets = build_shingle_sets(chunk["text"], shingle_words)
    signatures = compute_minhash_signatures(
        hashes, offsets, chosen_path.SIGNATURE_LENGTH
    )
    return pa.record_batch(
        {
            **{name: chunk[name] for name in DOC_KEY},
            "n_shingles": np.diff(offsets),
            **dict(
                zip(
                    _FINGERPRINT_COLUMNS,
                    compute_fingerprints(hashes, offsets).view(np.int64).T,
                )
            ),
            "tokens": to_binary_array(signatures, np.arange(len(signatures) + 1)),
        }
    )


def _with_canonical_ids(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate by id and add `original`: the minimum id with the same shingle set, or the row's own id if empty."""
    unique_docs = scratch.store(keep_first(sketches, ["doc_id"], [col("tag")]))
    fingerprints = (
        unique_docs.filter("n_shingles > 0")
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    )
    # Materialise first: Spark can split a skewed join key between stored tables, but not directly on an aggregate.
    duplicate_fingerprints = scratch.store(fingerprints.filter("n > 1"))
    canonical_id = coalesce("first", "doc_id").alias("original")
    labelled_docs = unique_docs.join(
        duplicate_fingerprints.hint("merge"), _FINGERPRINT_COLUMNS, "left"
    )
    labelled_docs = scratch.store(
        labelled_docs.select(*DOC_KEY, "n_shingles", "tokens", canonical_id)
    )
    scratch.release(unique_docs)
    return labelled_docs


def _find_components(linked_docs: DataFrame) -> DataFrame:
    """Return the minimum id (`least`) in each linked document's connected component.

    Connected components only need to be computed over hubs, using their shared documents as edges.
    """
    edges = linked_docs.filter(size("hubs") > 1).select(
        "doc_id", explode("hubs").alias("hub")
    )
    members = linked_docs.withColumn("hub", array_min("hubs"))
    members = members.join(
        find_connected_components(edges, "hub", "doc_id").hint("merge"), "hub", "left"
    )
    return members.select("doc_id", coalesce("least", "hub").alias("least"))
