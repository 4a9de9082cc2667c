"""Bag-of-words classification of short texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    isnotnull,
    lit,
    log,
    map_from_entries,
    sha2,
    struct,
    try_element_at,
    zeroifnull,
)

from queixario.functions.text import words


def with_predicted_label(
    df: DataFrame, train_df: DataFrame, text_col: str, label_col: str
) -> DataFrame:
    """Add `label_col` to `df` using a classifier trained on `train_df`, or null if there are no labelled examples.

    Uses complement naive Bayes (Rennie et al., ICML 2003), which tolerates small training sets and some label
    noise: each text gets the label with the lowest complement likelihood. Ties go to the label that sorts first.
    The model is a table of term counts, so the vocabulary is unbounded and predictions are deterministic.
    """
    # Add a sentinel term to every text so that the join does not drop texts with no known words.
    terms = explode(
        array_union(coalesce(words(text_col), array()), array(lit("")))
    ).alias("term")
    counts = (
        train_df.filter(isnotnull(label_col))
        .select(label_col, terms)
        .groupBy(label_col, "term")
        .count()
    )
    label_totals = dict(sorted(counts.groupBy(label_col).agg(F.sum("count")).collect()))
    if not label_totals:
        return df.withColumn(label_col, lit(None).cast("string"))

    term_stats = counts.groupBy("term").agg(
        F.sum("count").alias("uses"),
        map_from_entries(collect_list(struct(label_col, "count"))).alias("by_label"),
    )
    smoothed_total = sum(label_totals.values()) + term_stats.count()
    complement_totals = create_map(
        *(
            lit(value)
            for label, n in label_totals.items()
            for value in (label, smoothed_total - n)
        )
    )
    complement_count = col("uses") - zeroifnull(
        try_element_at("by_label", col(label_col))
    )
    text_hash = sha2(coalesce(text_col, lit("")), 256)
    predictions = (
        df.select(text_hash.alias("_digest"), terms)
        .distinct()
        .join(term_stats, "term")
        .select("*", explode(complement_totals).alias(label_col, "rival_size"))
        .groupBy("_digest", label_col)
        .agg(
            F.round(F.sum(log((complement_count + 1) / col("rival_size"))), 9).alias(
                "rival_likelihood"
            )
        )
        .groupBy("_digest")
        .agg(F.min(struct("rival_likelihood", label_col))[label_col].alias(label_col))
    )
    return (
        df.withColumn("_digest", text_hash)
        .join(predictions, "_digest")
        .select(*df.columns, label_col)
    )
