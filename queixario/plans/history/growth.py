"""Breakdown of year-over-year changes in bank complaint volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from queixario.functions.numbers import decimal_sum
from queixario.functions.periods import QUARTER, is_calendar_quarter
from queixario.functions.text import is_not_blank
from queixario.operators.joins import join_lookup
from queixario.plans.silver.tables import BANK_COMPLAINTS, complaint_volume
from queixario.storage.scratch import checkpoint_rows
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

_INTEGER_DECIMAL_TYPE = DecimalType(38, 0)


def compute_growth_breakdown(complaints: DataFrame) -> DataFrame:
    """Decompose the year-over-year change into contributions from new, exited and continuing institutions.

    Only quarters present in both years are compared, so a gap or a partial year does not appear as a decline.
    """
    volumes = complaints.select(
        *QUARTER, "instituicao_financeira", complaint_volume().alias("volume")
    )
    volumes = checkpoint_rows(
        volumes.filter(
            is_calendar_quarter() & is_not_blank("instituicao_financeira")
        ).dropna()
    )
    # Emit each row twice: as the current value for its own year and as the baseline for the next.
    exploded = volumes.withColumn("is_past", explode(lit([False, True])))
    exploded = exploded.withColumn("ano", col("ano") + col("is_past").cast("bigint"))
    common_quarters = (
        exploded.groupBy(*QUARTER)
        .agg(count_distinct("is_past").alias("roles"))
        .filter("roles = 2")
    )
    quarters_by_year = checkpoint_rows(
        common_quarters.groupBy("ano").agg(collect_set("trimestre").alias("quarters"))
    )

    volume = col("volume")
    previous = col("before")
    current = col("now")
    institution_totals = (
        join_lookup(exploded, quarters_by_year, ["ano"])
        .filter(array_contains("quarters", col("trimestre")))
        .withColumns(
            {"ano": col("ano").cast("int"), "trimestres": array_size("quarters")}
        )
        .groupBy("ano", "trimestres", "instituicao_financeira")
        .agg(
            decimal_sum(when(col("is_past"), volume)).alias("before"),
            decimal_sum(when(~col("is_past"), volume)).alias("now"),
        )
    )
    metrics = {
        "total_anterior": previous,
        "total_atual": current,
        "efeito_entradas": when(previous.isNull(), current),
        "efeito_saidas": when(current.isNull(), -previous),
        "efeito_permanentes": current - previous,
    }
    sums = (
        zeroifnull(F.sum(metric)).cast(_INTEGER_DECIMAL_TYPE).alias(name)
        for name, metric in metrics.items()
    )
    pct_change = _percent_change(col("total_anterior"), col("total_atual"))
    return (
        institution_totals.groupBy("ano", "trimestres")
        .agg(*sums)
        .withColumn("variacao_pct", pct_change)
    )


def complaint_growth_breakdown(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Attribute the year-over-year change in bank complaints to new, exited and continuing institutions."""
    return compute_growth_breakdown(
        Workspace(spark, data_dir, warehouse).clean(BANK_COMPLAINTS)
    )


def _percent_change(previous: Column, current: Column) -> Column:
    """Return the percent change, rounded half up to one decimal place.

    Uses integer arithmetic on decimals, since the totals may exceed 64 bits.
    """
    numerator = F.abs(current - previous) * 2000 + previous
    tenths = ((numerator - numerator % (2 * previous)) / (2 * previous)).cast(
        DecimalType(32, 0)
    )
    return when(
        previous > 0,
        (when(current < previous, -tenths).otherwise(tenths) / 10).cast(
            DecimalType(38, 1)
        ),
    )
