"""Linear trend forecasting of each institution's quarterly complaints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from queixario.functions.periods import (
    is_calendar_quarter,
    quarter_from_quarter_index,
    to_quarter_index,
    year_from_quarter_index,
)
from queixario.functions.text import is_not_blank
from queixario.plans.silver.tables import BANK_COMPLAINTS, complaint_volume
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

_EPSILON = 1e-8


def fit_linear_trends(complaints: DataFrame, min_quarters: int = 4) -> DataFrame:
    """Return each institution's least-squares slope per quarter and its forecast for the next quarter.

    All trends are fitted in a single aggregation. The sums use exact decimals, so the result does not
    depend on summation order.
    """
    observations = complaints.filter(
        is_calendar_quarter() & is_not_blank("instituicao_financeira")
    ).select(
        "instituicao_financeira",
        to_quarter_index().cast("decimal(11,0)").alias("t"),
        complaint_volume().cast("decimal(19,0)").alias("v"),
    )
    t, v, n = col("t"), col("v"), count("*")
    scaled_covariance = n * F.sum(t * v) - F.sum(t) * F.sum(v)
    scaled_variance = n * F.sum(t * t) - F.sum(t) * F.sum(t)
    slope = try_divide(scaled_covariance.cast("double"), scaled_variance.cast("double"))
    next_quarter = F.max(t) + 1
    forecast = (
        F.sum(v).cast("double") + slope * (n * next_quarter - F.sum(t)).cast("double")
    ) / n
    return (
        observations.filter(v.isNotNull())
        .groupBy("instituicao_financeira")
        .agg(
            n.alias("trimestres"),
            _snap_to_zero(slope).alias("inclinacao"),
            year_from_quarter_index(next_quarter).alias("ano_previsto"),
            quarter_from_quarter_index(next_quarter).alias("trimestre_previsto"),
            _snap_to_zero(forecast).alias("previsao"),
        )
        .filter(col("trimestres") >= min_quarters)
    )


def complaint_trend_forecast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Forecast each institution's complaint volume for the next quarter, to identify worsening trends."""
    workspace = Workspace(spark, data_dir, warehouse)
    return fit_linear_trends(workspace.clean(BANK_COMPLAINTS))


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
