"""Theme classification of irregularity wordings, trained on a small analyst-labelled set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from queixario.functions.text import blank_to_null
from queixario.models.text_classifier import with_predicted_label
from queixario.plans.silver.tables import BANK_IRREGULARITIES
from queixario.storage.scratch import checkpoint_rows
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

TRAINING_SET, HELD_OUT_SET = "treino", "teste"


def count_wordings(raw_df: DataFrame) -> DataFrame:
    """Count the rows for each trimmed, non-blank wording in a raw table."""
    wordings = raw_df.select(
        blank_to_null("irregularidade").alias("irregularidade")
    ).dropna()
    return wordings.groupBy("irregularidade").agg(count("*").alias("linhas"))


def select_labelled_examples(labels: DataFrame, split: str) -> DataFrame:
    columns = (
        blank_to_null(name).alias(name)
        for name in ("irregularidade", "macro_categoria")
    )
    return labels.filter(col("conjunto") == split).select(*columns).dropna()


def predict_themes(raw_df: DataFrame, labels: DataFrame) -> DataFrame:
    examples = select_labelled_examples(labels, TRAINING_SET)
    return with_predicted_label(
        count_wordings(raw_df), examples, "irregularidade", "macro_categoria"
    )


def compute_held_out_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    ground_truth = select_labelled_examples(labels, HELD_OUT_SET).withColumnRenamed(
        "macro_categoria", "truth"
    )
    is_correct = col("macro_categoria") == col("truth")
    return ground_truth.join(predictions, "irregularidade").agg(
        count("*").alias("rotulos"),
        count_if(is_correct).alias("acertos"),
        avg(is_correct.cast("int")).alias("acuracia"),
    )


def macro_category_classifier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict the theme of every bank irregularity wording, and report accuracy on held-out labels.

    Unlike keyword rules, this also classifies wordings that do not mention their theme.
    """
    workspace = Workspace(spark, data_dir, warehouse)
    labels = workspace.landed("irregularity_labels")
    predictions = checkpoint_rows(
        predict_themes(workspace.raw(BANK_IRREGULARITIES), labels)
    )
    workspace.warehouse.report(
        "theme_accuracy", compute_held_out_accuracy(predictions, labels)
    )
    return predictions
