"""Build a training mix from raw documents, removing toxicity, near-duplicates, repeated passages and contamination.

Each stage takes (spark, docs, sf_dir), where `docs` has the schema of the `documents` table and `sf_dir` is
the directory containing `documents`, `labels` and `benchmark`. Extra columns pass through regardless of name.
Empty input produces empty output, and texts may be of any length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from queixario.llm import jobs
from queixario.llm.corpus import word_count
from queixario.llm.dedup.decontamination import drop_contaminated
from queixario.llm.dedup.near_duplicates import drop_near_duplicates
from queixario.llm.dedup.substrings import remove_repeated_passages
from queixario.llm.mixing import repeat_rows
from queixario.storage.scratch import Scratch, materialised, shuffles_released


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Null and empty texts are kept."""
    return jobs.build_toxicity_model(spark, sf_dir).drop_toxic(docs, threshold=0.5)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with a null id or no words are kept."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word windows and recompute `n_chars`, dropping documents that lose all their words.

    Unaffected documents, including null and empty texts, pass through unchanged. Duplicate rows count as repeats.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row")), window=35
    )
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    is_unchanged = col("n_removed") == 0
    deduped_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return deduped_df.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, numbered by `copy` (overwriting any existing `copy` column).

    A null source is treated as its own source. Documents with no words get only their source's guaranteed copies.
    """
    mix = jobs.build_training_mix(
        docs.select("doc_id", "source", struct("*").alias("row")),
        word_count("row.text"),
    )
    return (
        repeat_rows(mix)
        .select(col("row").withField("copy", col("copy")).alias("row"))
        .select("row.*")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = source_docs = jobs.read_table(spark, sf_dir, "documents")
    with shuffles_released(spark), Scratch(spark) as scratch:
        for _, stage in filter_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if previous_docs is not source_docs:
                scratch.release(previous_docs)
        return materialised(final_stage(spark, docs, sf_dir))
