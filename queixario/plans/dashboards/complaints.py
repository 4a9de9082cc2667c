"""Complaint dashboard datasets: latest-quarter and all-time rankings, rates, quantiles and conglomerate totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, percentile_approx

from queixario.functions.numbers import total
from queixario.functions.periods import QUARTER
from queixario.functions.text import is_not_blank
from queixario.operators.ranking import (
    ranking_order,
    in_latest_quarter,
    ranking_sort_key,
    top_n_overall,
)
from queixario.operators.skew import repartition_for_aggregation
from queixario.plans.gold.complaints import VOLUME_RANKING, compute_complaint_metrics
from queixario.plans.silver.tables import (
    BANK_COMPLAINTS,
    CONGLOMERATE_COMPLAINTS,
    complaint_volume,
)
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of a quantile is at most 1 / accuracy of the quarter's row count.
_QUANTILE_ACCURACY = 1000


def get_quarter_top_institutions(quarter: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top institutions by complaint volume, given the silver rows of a single quarter."""
    top_institutions = top_n_overall(
        compute_complaint_metrics(quarter),
        ranking_order(VOLUME_RANKING.metric, VOLUME_RANKING.tie),
        limit,
        VOLUME_RANKING.name,
    )
    return top_institutions.select(
        *QUARTER,
        VOLUME_RANKING.name,
        "categoria",
        "instituicao_financeira",
        "qtd_reclamacoes",
        "taxa_reclamacoes_por_milhao",
        "indice",
    )


def get_all_time_top_institutions(
    complaints: DataFrame, limit: int = 15, row_count: int | None = None
) -> DataFrame:
    totals = (
        repartition_for_aggregation(complaints, "instituicao_financeira", row_count)
        .filter(is_not_blank("instituicao_financeira"))
        .groupBy("instituicao_financeira")
        .agg(
            total(complaint_volume()).alias("total_reclamacoes"),
            count(complaint_volume()).alias("periodos"),
        )
    )
    return top_n_overall(
        totals, ranking_order("total_reclamacoes", "instituicao_financeira"), limit
    )


def get_highest_rates(complaints: DataFrame, limit: int = 15) -> DataFrame:
    """Return the highest complaint rates in the "Top" size class.

    Smaller institutions are excluded because a few complaints can inflate their rate.
    """
    rate_column = "taxa_reclamacoes_por_milhao"
    large_institutions = compute_complaint_metrics(complaints).filter(
        (col("categoria") == "Top") & isnotnull(rate_column)
    )
    rates = large_institutions.select(
        *QUARTER,
        "instituicao_financeira",
        "qtd_reclamacoes",
        "qtd_total_clientes_ccs_scr",
        rate_column,
    )
    return top_n_overall(
        rates, ranking_order(rate_column, *QUARTER, "instituicao_financeira"), limit
    )


def compute_index_quantiles(complaints: DataFrame) -> DataFrame:
    quantile_array = percentile_approx(
        "indice", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = (quantile_array[i].alias(name) for i, name in enumerate(_QUANTILES))
    return (
        complaints.filter(isnotnull("indice"))
        .groupBy(*QUARTER)
        .agg(count("*").alias("qtd_indices"), *quantiles)
    )


def aggregate_by_conglomerate(members: DataFrame) -> DataFrame:
    return (
        members.filter(is_not_blank("conglomerado"))
        .groupBy(*QUARTER, "conglomerado")
        .agg(
            count("*").alias("membros"),
            total("qtd_total_respondidas").alias("total_respondidas"),
            total("qtd_procedentes").alias("total_procedentes"),
            F.min(ranking_sort_key("qtd_procedentes", "instituicao_financeira"))[
                "tie"
            ].alias("maior_membro"),
        )
    )


def latest_complaint_ranking(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Return the top 10 institutions by complaint volume in the latest quarter, up to an optional cutoff."""
    workspace = Workspace(spark, data_dir, warehouse)
    return get_quarter_top_institutions(
        workspace.clean(
            BANK_COMPLAINTS, only=partial(in_latest_quarter, year=year, quarter=quarter)
        )
    )


def top_complaint_institutions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the top 15 institutions by complaint volume across all years."""
    workspace = Workspace(spark, data_dir, warehouse)
    return get_all_time_top_institutions(
        workspace.clean(BANK_COMPLAINTS), row_count=workspace.most_rows(BANK_COMPLAINTS)
    )


def top_complaint_rates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the 15 highest quarterly complaint rates per million clients among large institutions."""
    workspace = Workspace(spark, data_dir, warehouse)
    return get_highest_rates(workspace.clean(BANK_COMPLAINTS))


def approx_index_quantiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the quarterly p50, p90 and p99 of the complaint index, as a summary robust to outliers."""
    workspace = Workspace(spark, data_dir, warehouse)
    return compute_index_quantiles(workspace.clean(BANK_COMPLAINTS))


def conglomerate_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate by conglomerate and quarter, and identify the member with the most upheld complaints."""
    workspace = Workspace(spark, data_dir, warehouse)
    return aggregate_by_conglomerate(workspace.clean(CONGLOMERATE_COMPLAINTS))
