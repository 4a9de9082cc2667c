"""Jobs that run the operators with production settings, given a Spark session and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, sha2, trim

from queixario.llm.corpus import is_held_out, word_count
from queixario.llm.dedup.decontamination import flag_contaminated
from queixario.llm.dedup.near_duplicates import find_near_duplicate_groups
from queixario.llm.dedup.substrings import remove_repeated_passages
from queixario.llm.mixing import assign_cyclic_weights, mix_sources
from queixario.llm.neighbours import find_nearest_neighbours
from queixario.llm.scoring.kneser_ney import train_language_model
from queixario.llm.scoring.quality import train_quality_model
from queixario.llm.scoring.toxicity import ToxicityModel, train_toxicity_model
from queixario.storage.scratch import materialised

_CLASSIFIER_FOLDS = 5
_LANGUAGE_MODEL_FOLDS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th one, by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out 20% of the labels from training. Scores >= 0.3 pass."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, _read_training_labels(spark, data_dir))
    return _select_predictions(model.score(docs), col("quality"), threshold=0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training. Scores >= 0.5 are toxic."""
    scored = build_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _select_predictions(scored, col("toxicity"), threshold=0.5)


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialised(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    mix = build_training_mix(sizes, col("size"))
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def compute_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's likelihood under a trigram model trained with 10% of the documents held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(_LANGUAGE_MODEL_FOLDS)
    )
    model = train_language_model(docs.filter(~col("held_out")), order=3)
    train_tokens = lit(model.training_tokens).cast("long").alias("train_tokens")
    scored = model.score(docs)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, and list the matching items."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "coverage", "reparameterised"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, linking at Jaccard similarity >= 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity=0.85, shingle_words=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows, and compute a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalised_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return train_toxicity_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def build_training_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1, targeting 150% of the total size and at most two copies per document."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, (5, 2, 1)),
        total_share=1.5,
        max_copies=2,
        size=size,
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out(_CLASSIFIER_FOLDS))


def _select_predictions(
    scored: DataFrame, score: Column, threshold: float
) -> DataFrame:
    held_out = is_held_out(_CLASSIFIER_FOLDS)
    predicted = (score >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )
