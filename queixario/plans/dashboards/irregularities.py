"""Irregularity dashboard datasets: totals by institution, theme and quarter, and affected institution counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    row_number,
    when,
)

from queixario.functions.classes import first_matching_label, keyword_theme
from queixario.functions.numbers import total
from queixario.functions.periods import QUARTER
from queixario.functions.text import is_not_blank
from queixario.operators.ranking import (
    ranking_order,
    in_latest_quarter,
    ranking_sort_key,
    top_n_overall,
    with_ranks,
)
from queixario.operators.skew import repartition_for_aggregation
from queixario.plans.gold.irregularities import (
    BY_UPHELD_IN_QUARTER,
    irregularity_totals,
)
from queixario.plans.silver.tables import BANK_IRREGULARITIES
from queixario.storage.scratch import checkpoint_rows
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

# The quarters for which irregularities have been published: 2024 Q1 to 2026 Q2.
PUBLISHED_QUARTERS = tuple((2024 + offset // 4, offset % 4 + 1) for offset in range(10))

_DISTINCT_COUNT_RSD = 0.015


def get_top_institutions_by_upheld(
    quarter: DataFrame, limit: int = 15, row_count: int | None = None
) -> DataFrame:
    """Return the top institutions by upheld complaints, given the silver rows of a single quarter."""
    totals = (
        repartition_for_aggregation(quarter, "instituicao_financeira", row_count)
        .filter(is_not_blank("instituicao_financeira"))
        .groupBy(*QUARTER, "instituicao_financeira")
        .agg(
            total("qtd_procedentes").alias("total_procedentes"),
            count("irregularidade").alias("qtd_tipos_irregularidade"),
            F.min(ranking_sort_key("qtd_procedentes", "irregularidade"))["tie"].alias(
                "principal_irregularidade"
            ),
        )
    )
    return top_n_overall(
        totals, ranking_order("total_procedentes", "instituicao_financeira"), limit
    )


def aggregate_by_theme(
    irregularities: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Aggregate irregularities by quarter and theme.

    Distinct institutions are counted by their first row in each group, so no task holds a set of names in memory.
    """
    theme_window = Window.partitionBy(
        "instituicao_financeira", *QUARTER, "macro_categoria"
    ).orderBy("irregularidade")
    categorized = (
        repartition_for_aggregation(irregularities, "instituicao_financeira", row_count)
        .withColumn("macro_categoria", keyword_theme(col("irregularidade")))
        .withColumn("is_first", row_number().over(theme_window) == 1)
    )
    return categorized.groupBy(*QUARTER, "macro_categoria").agg(
        count_distinct("irregularidade").alias("qtd_tipos_irregularidade"),
        count_if(col("is_first") & isnotnull("instituicao_financeira")).alias(
            "qtd_instituicoes"
        ),
        total("qtd_procedentes").alias("total_procedentes"),
    )


def pivot_upheld_by_quarter(
    irregularities: DataFrame, quarters: Sequence[tuple[int, int]] = PUBLISHED_QUARTERS
) -> DataFrame:
    """Pivot to one row per institution and one column per quarter. Unmatched rows go to `procedentes_outros`."""
    cases = [
        (
            (col("ano") == year) & (col("trimestre") == quarter),
            f"procedentes_{year}_t{quarter}",
        )
        for year, quarter in quarters
    ]
    pivot_columns = [*(name for _, name in cases), "procedentes_outros"]
    sums = (
        total(when(col("column") == name, col("qtd_procedentes"))).alias(name)
        for name in pivot_columns
    )
    return (
        irregularities.withColumn(
            "column", first_matching_label(cases, pivot_columns[-1])
        )
        .groupBy("instituicao_financeira")
        .agg(*sums, total("qtd_procedentes").alias("total_procedentes"))
    )


def estimate_distinct_institutions(irregularities: DataFrame) -> DataFrame:
    """Estimate the number of distinct institutions per year and irregularity.

    Duplicates do not affect a HyperLogLog sketch, so the input needs no deduplication and is not shuffled.
    """
    institution = when(
        is_not_blank("instituicao_financeira"), col("instituicao_financeira")
    )
    institution_count = approx_count_distinct(institution, _DISTINCT_COUNT_RSD)
    return (
        irregularities.filter(is_not_blank("irregularidade"))
        .groupBy("ano", "irregularidade")
        .agg(
            count("*").alias("linhas"),
            institution_count.alias("qtd_instituicoes_aprox"),
        )
    )


def latest_irregularity_ranking(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Rank all irregularities by upheld complaints in the latest quarter, up to an optional cutoff."""
    workspace = Workspace(spark, data_dir, warehouse)
    irregularities = workspace.clean(
        BANK_IRREGULARITIES, only=partial(in_latest_quarter, year=year, quarter=quarter)
    )
    return with_ranks(
        checkpoint_rows(irregularity_totals(irregularities)),
        BY_UPHELD_IN_QUARTER,
        before="irregularidade",
    )


def top_irregularity_institutions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Return the top 15 institutions by upheld complaints, each with its main irregularity.

    Uses the latest quarter, up to an optional cutoff.
    """
    workspace = Workspace(spark, data_dir, warehouse)
    irregularities = workspace.clean(
        BANK_IRREGULARITIES, only=partial(in_latest_quarter, year=year, quarter=quarter)
    )
    return get_top_institutions_by_upheld(
        irregularities, row_count=workspace.most_rows(BANK_IRREGULARITIES)
    )


def irregularity_macro_categories(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate each quarter into eight keyword themes, since about 200 descriptions are too many to chart."""
    workspace = Workspace(spark, data_dir, warehouse)
    return aggregate_by_theme(
        workspace.clean(BANK_IRREGULARITIES), workspace.most_rows(BANK_IRREGULARITIES)
    )


def irregularity_evolution_wide(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each institution's upheld complaints in wide format, with one column per quarter."""
    workspace = Workspace(spark, data_dir, warehouse)
    return pivot_upheld_by_quarter(workspace.clean(BANK_IRREGULARITIES))


def approx_irregularity_reach(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct institutions per irregularity and year in a single pass over the raw rows."""
    workspace = Workspace(spark, data_dir, warehouse)
    return estimate_distinct_institutions(
        BANK_IRREGULARITIES.typed(workspace.raw(BANK_IRREGULARITIES))
    )
