"""Imputation of ombudsman grades that are no longer published, so that risk can still be assessed."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from queixario.functions.numbers import GRADE_TYPE
from queixario.functions.periods import QUARTER
from queixario.plans.gold.risk import with_risk
from queixario.plans.silver.tables import BANK_COMPLAINTS, OMBUDSMAN, complaint_volume
from queixario.storage.scratch import cached, materialised
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

LAST_TRAINING_YEAR = 2020

_KEY = (*QUARTER, "instituicao_financeira")
_WORST_GRADE, _BEST_GRADE = 0.0, 5.0
_L2_PENALTY = 0.01


def build_grade_examples(complaints: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the features and the grade, if any, for each institution and quarter."""
    risk_df = with_risk(
        complaints.withColumn("qtd_reclamacoes", complaint_volume()), reports
    )
    return risk_df.select(
        *_KEY,
        "nota_ouvidoria",
        *(feature.alias(name) for name, feature in _build_features().items()),
    )


def predict_grades(
    examples: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict a grade for every example after the training period, or null if that period has no grades.

    A ridge regression predicts a grade from the quarter's complaint metrics. Service quality changes slowly,
    so the prediction is averaged with the institution's training grades as one additional observation.
    """
    train_df = _filter_training_examples(examples, last_training_year)
    inference_df = examples.filter(col("ano") > last_training_year)
    if train_df.isEmpty():
        return inference_df.select(
            *_KEY, "nota_ouvidoria", lit(None).cast("double").alias("nota_estimada")
        )
    grade_history = train_df.groupBy("instituicao_financeira").agg(
        F.sum("nota_ouvidoria").alias("grade_sum"), count("*").alias("grades")
    )
    blended_grade = (_fit_regression(train_df) + zeroifnull("grade_sum")) / (
        1 + zeroifnull("grades")
    )
    prediction = F.round(
        _clamp(blended_grade, _WORST_GRADE, _BEST_GRADE), GRADE_TYPE.scale
    ).alias("nota_estimada")
    return inference_df.join(grade_history, "instituicao_financeira", "left").select(
        *_KEY, "nota_ouvidoria", prediction
    )


def compute_held_out_mae(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error on held-out grades, for the model and for a training-mean baseline."""
    grade = col("nota_ouvidoria").cast("double")
    eval_df = predictions.filter(grade.isNotNull()).withColumn(
        "guess", train_df.agg(avg(grade)).scalar()
    )
    return eval_df.agg(
        count("*").alias("notas"),
        avg(F.abs(grade - col("nota_estimada"))).alias("erro_medio"),
        avg(F.abs(grade - col("guess"))).alias("erro_medio_sem_modelo"),
    )


def ombudsman_grade_estimate(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Predict each institution's quarterly grades after the training period, and report the error on known grades."""
    workspace = Workspace(spark, data_dir, warehouse)
    with cached(
        build_grade_examples(
            workspace.clean(BANK_COMPLAINTS), workspace.clean(OMBUDSMAN)
        )
    ) as examples:
        predictions = materialised(predict_grades(examples, last_training_year))
        mae_df = compute_held_out_mae(
            predictions, _filter_training_examples(examples, last_training_year)
        )
        workspace.warehouse.report("grade_estimate_error", mae_df)
    return predictions


def _build_features() -> dict[str, Column]:
    """Build features common to both file layouts, clamped or log-scaled to limit outliers, plus null indicators."""
    upheld = coalesce(
        "qtd_reclamacoes_reguladas_procedentes", "qtd_reclamacoes_procedentes"
    )
    features = {
        "upheld_share": _clamp(try_divide(upheld, "qtd_reclamacoes"), 0.0, 1.0),
        "log_volume": log1p("qtd_reclamacoes"),
        "log_clients": log1p("qtd_total_clientes_ccs_scr"),
        "log_index": log1p("indice"),
    }
    imputed_features = {name: zeroifnull(feature) for name, feature in features.items()}
    null_indicators = {
        f"no_{name}": feature.isNull().cast("double")
        for name, feature in features.items()
    }
    return imputed_features | null_indicators


def _filter_training_examples(
    examples: DataFrame, last_training_year: int
) -> DataFrame:
    return examples.filter(
        (col("ano") <= last_training_year) & isnotnull("nota_ouvidoria")
    )


def _fit_regression(train_df: DataFrame) -> Column:
    """Solve the normal equations in one pass, and return the fitted model as a column expression."""
    feature_cols = list(_build_features())
    regression = LinearRegression(
        labelCol="nota_ouvidoria", regParam=_L2_PENALTY, solver="normal"
    )
    model = regression.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            train_df
        )
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, lit(model.intercept))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
