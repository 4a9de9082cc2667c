"""Rankings, annual summaries and a sector comparison of bank and consortium complaints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import DecimalType

from queixario.functions.classes import BANK_TOP_PREFIXES, size_class
from queixario.functions.numbers import (
    MEAN_INDEX_TYPE,
    per_million,
    rounded_mean,
    total,
)
from queixario.functions.periods import QUARTER, SEMESTER_COLUMNS
from queixario.operators.ranking import Ranking, with_ranks
from queixario.operators.skew import repartition_for_aggregation
from queixario.plans.silver.tables import (
    BANK_COMPLAINTS,
    CONSORTIUM_COMPLAINTS,
    complaint_volume,
)
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

COMPLAINT_RANKING = "gold_complaint_ranking"
VOLUME_RANKING = Ranking(
    "ranking_periodo", QUARTER, "qtd_reclamacoes", "instituicao_financeira"
)

_YEARLY_RATE_TYPE = DecimalType(31, 2)


def compute_complaint_metrics(complaints: DataFrame) -> DataFrame:
    """Derive the size class, complaint volume and rate per million clients from silver bank complaints.

    A single volume column covers all years.
    """
    return complaints.select(
        *QUARTER,
        size_class(col("categoria"), BANK_TOP_PREFIXES).alias("categoria"),
        "tipo",
        "cnpj_if",
        "instituicao_financeira",
        "indice",
        complaint_volume().alias("qtd_reclamacoes"),
        "qtd_reclamacoes_reguladas_procedentes",
        "qtd_reclamacoes_reguladas_outras",
        "qtd_reclamacoes_nao_reguladas",
        "qtd_total_clientes_ccs_scr",
        "qtd_clientes_ccs",
        "qtd_clientes_scr",
        "qtd_clientes_fgc",
        per_million(complaint_volume(), col("qtd_total_clientes_ccs_scr")).alias(
            "taxa_reclamacoes_por_milhao"
        ),
        "tipo_instituicao",
        "data_carga",
    )


def ranked_by_volume(figures: DataFrame) -> DataFrame:
    """Rank the output of `compute_complaint_metrics` by complaint volume within each quarter."""
    return with_ranks(figures, VOLUME_RANKING, before="tipo_instituicao")


def write_complaint_ranking(warehouse: Warehouse, complaints: DataFrame) -> DataFrame:
    """Write the ranking partitioned by quarter, so a later refresh can overwrite individual partitions."""
    return warehouse.replace(
        COMPLAINT_RANKING,
        ranked_by_volume(compute_complaint_metrics(complaints)),
        partition_by=QUARTER,
    )


def complaint_annual_summary(
    complaints: DataFrame, row_count: int | None = None
) -> DataFrame:
    complaints = repartition_for_aggregation(
        complaints, "instituicao_financeira", row_count
    )
    aggregates = _build_yearly_aggregates(
        "qtd_reclamacoes", "qtd_total_clientes_ccs_scr"
    )
    institution_count = count_distinct("instituicao_financeira").alias(
        "qtd_instituicoes"
    )
    return (
        compute_complaint_metrics(complaints)
        .groupBy("ano", "categoria")
        .agg(institution_count, *aggregates)
    )


def consortium_ranking(complaints: DataFrame) -> DataFrame:
    rate = per_million(col("qtd_total_reclamacoes"), col("qtd_clientes_consorciados"))
    source_columns = complaints.drop(
        "ano_extracao", "periodo_extracao", "data_carga"
    ).columns
    return with_ranks(
        complaints.select(
            *source_columns, rate.alias("taxa_reclamacoes_por_milhao"), "data_carga"
        ),
        Ranking(
            "ranking_volume",
            SEMESTER_COLUMNS,
            "qtd_total_reclamacoes",
            "administradora",
        ),
        Ranking("ranking_indice", SEMESTER_COLUMNS, "indice", "administradora"),
        before="data_carga",
    )


def consortium_annual_summary(complaints: DataFrame) -> DataFrame:
    return complaints.groupBy("ano").agg(
        count_distinct("administradora").alias("qtd_administradoras"),
        *_build_yearly_aggregates("qtd_total_reclamacoes", "qtd_clientes_consorciados"),
        total("qtd_reclamacoes_procedentes").alias("total_procedentes"),
        total("qtd_reclamacoes_nao_reguladas").alias("total_nao_reguladas"),
    )


def compare_sectors(banks: DataFrame, consortia: DataFrame) -> DataFrame:
    """Compute annual metrics for both sectors. They share no institutions, so only totals are comparable.

    `banks` has the output schema of `compute_complaint_metrics`. The gold ranking tables are valid
    inputs for both arguments.
    """
    bank_summary = banks.groupBy(lit("Bancos e Financeiras").alias("fonte"), "ano").agg(
        lit("Trimestral").alias("periodicidade"),
        count_distinct("instituicao_financeira").alias("qtd_instituicoes"),
        *_build_yearly_aggregates("qtd_reclamacoes", "qtd_total_clientes_ccs_scr"),
    )
    consortium_summary = consortia.groupBy(lit("Consórcios").alias("fonte"), "ano").agg(
        lit("Semestral").alias("periodicidade"),
        count_distinct("administradora").alias("qtd_instituicoes"),
        *_build_yearly_aggregates("qtd_total_reclamacoes", "qtd_clientes_consorciados"),
    )
    rate = per_million(
        col("total_reclamacoes"), col("total_clientes"), _YEARLY_RATE_TYPE
    )
    return bank_summary.unionByName(consortium_summary).withColumn(
        "taxa_por_milhao", rate
    )


def gold_complaint_ranking(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each institution's quarterly rank by complaint volume, with its rate per million clients."""
    workspace = Workspace(spark, data_dir, warehouse)
    with workspace.held(BANK_COMPLAINTS) as complaints:
        return write_complaint_ranking(workspace.warehouse, complaints)


def gold_complaint_annual_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write institution, complaint and client counts and the mean index per year and size class."""
    workspace = Workspace(spark, data_dir, warehouse)
    summary = complaint_annual_summary(
        workspace.clean(BANK_COMPLAINTS), workspace.most_rows(BANK_COMPLAINTS)
    )
    return workspace.warehouse.replace("gold_complaint_annual_summary", summary)


def gold_consortium_ranking(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each administrator's ranks per semester, by complaint volume and by index."""
    workspace = Workspace(spark, data_dir, warehouse)
    with workspace.held(CONSORTIUM_COMPLAINTS) as complaints:
        ranking = consortium_ranking(complaints)
        return workspace.warehouse.replace("gold_consortium_ranking", ranking)


def gold_consortium_annual_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write administrator, complaint and member counts and the mean index per year."""
    workspace = Workspace(spark, data_dir, warehouse)
    summary = consortium_annual_summary(workspace.clean(CONSORTIUM_COMPLAINTS))
    return workspace.warehouse.replace("gold_consortium_annual_summary", summary)


def gold_sector_comparison(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the annual complaint volume, index and rate of banks and consortia to one table."""
    workspace = Workspace(spark, data_dir, warehouse)
    banks = compute_complaint_metrics(workspace.clean(BANK_COMPLAINTS))
    comparison = compare_sectors(banks, workspace.clean(CONSORTIUM_COMPLAINTS))
    return workspace.warehouse.replace("gold_sector_comparison", comparison)


def _build_yearly_aggregates(volume_column: str, clients_column: str) -> list[Column]:
    return [
        total(volume_column).alias("total_reclamacoes"),
        rounded_mean("indice", MEAN_INDEX_TYPE).alias("indice_medio"),
        total(clients_column).alias("total_clientes"),
    ]
