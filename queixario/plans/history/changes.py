"""Metric restatements across loads and quarter-over-quarter rank changes for each institution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, try_subtract, when

from queixario.functions.periods import QUARTER, is_calendar_quarter, to_quarter_index
from queixario.functions.text import is_not_blank
from queixario.operators.history import build_version_history
from queixario.operators.ranking import with_ranks
from queixario.plans.gold.complaints import VOLUME_RANKING
from queixario.plans.silver.tables import BANK_COMPLAINTS, complaint_volume
from queixario.storage.scratch import checkpoint_rows
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace


def find_restatements(raw: DataFrame) -> DataFrame:
    typed = BANK_COMPLAINTS.typed(raw).withColumn("qtd_reclamacoes", complaint_volume())
    versions = build_version_history(
        typed, BANK_COMPLAINTS.key, ["qtd_reclamacoes", "indice"]
    )
    return versions.select(*QUARTER, *versions.drop(*QUARTER).columns)


def compute_rank_changes(ranking: DataFrame) -> DataFrame:
    """Compute volume and rank changes from the previous calendar quarter, or null if that quarter is missing."""
    # Each institution has one row per quarter, so the number of quarters bounds the window partition size.
    institution_window = Window.partitionBy("instituicao_financeira").orderBy(*QUARTER)

    def lag_one_quarter(column: str) -> Column:
        is_consecutive = (
            lag(to_quarter_index()).over(institution_window) == to_quarter_index() - 1
        )
        return when(is_consecutive, lag(column).over(institution_window))

    return (
        ranking.filter(is_calendar_quarter() & is_not_blank("instituicao_financeira"))
        .select(
            *QUARTER,
            "instituicao_financeira",
            "qtd_reclamacoes",
            "ranking_periodo",
            lag_one_quarter("qtd_reclamacoes").alias("qtd_anterior"),
            lag_one_quarter("ranking_periodo").alias("ranking_anterior"),
        )
        .withColumn("variacao", try_subtract("qtd_reclamacoes", "qtd_anterior"))
        .withColumn(
            "posicoes_subidas", col("ranking_anterior") - col("ranking_periodo")
        )
    )


def complaint_restatements(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return every version of each institution's quarterly metrics with its validity period, for auditing."""
    workspace = Workspace(spark, data_dir, warehouse)
    return find_restatements(workspace.raw(BANK_COMPLAINTS))


def complaint_rank_movement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each institution's quarter-over-quarter change in complaint volume and rank."""
    workspace = Workspace(spark, data_dir, warehouse)
    complaints = workspace.clean(BANK_COMPLAINTS)
    volumes = complaints.select(
        *QUARTER, "instituicao_financeira", complaint_volume().alias("qtd_reclamacoes")
    )
    return compute_rank_changes(
        with_ranks(checkpoint_rows(volumes), VOLUME_RANKING, before="qtd_reclamacoes")
    )
