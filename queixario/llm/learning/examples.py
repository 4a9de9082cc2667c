"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from queixario.storage.scratch import Scratch


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Sample full texts with their labels, as rows of (zero-based `example`, boolean `label`, `text`).

    `labels` contains `doc_id` and the 0/1 column named by `label_col`. Examples are selected in order of
    hashed id, up to `max_examples` rows and `max_bytes` of text in total.
    Null labels and labels without a matching document are ignored. Rows are deduplicated by id, keeping
    the maximum label and the lexicographically greatest text.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int") == 1).alias("label"))
        .dropna()
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    sampled_docs = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sampled_docs = scratch.store(
        sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )

    window = Window.orderBy(*sort_keys)
    sizes = sampled_docs.select(
        "doc_id", coalesce(octet_length("text"), lit(0)).alias("size")
    )
    numbered = sizes.select(
        "doc_id",
        (row_number().over(window) - 1).alias("example"),
        F.sum("size").over(window).alias("bytes"),
    )
    examples = sampled_docs.join(
        broadcast(numbered.filter(col("bytes") <= max_bytes)), "doc_id"
    )
    return examples.select("example", "label", "text")
