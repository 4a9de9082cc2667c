"""The service and irregularity fact tables and their shared institution dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from queixario.functions.periods import QUARTER
from queixario.operators.checks import require_unique
from queixario.operators.columns import union_by_name
from queixario.plans.gold.risk import unranked_risk
from queixario.plans.silver.tables import (
    BANK_COMPLAINTS,
    BANK_IRREGULARITIES,
    CONSORTIUM_COMPLAINTS,
)
from queixario.plans.star.dimensions import (
    DIM_INSTITUTION,
    DIM_IRREGULARITY,
    DIM_RISK,
    DIM_TIME,
    write_star_schema,
)
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

BANK = "Banco"
CONSORTIUM = "Consórcio"


def build_service_rows(risk: DataFrame, consortia: DataFrame) -> DataFrame:
    """Union bank and consortium rows into a common schema, mapping each semester to its last quarter."""
    bank_rows = risk.select(
        *QUARTER,
        *_build_institution_columns("instituicao_financeira", BANK),
        "classificacao_risco",
        col("qtd_reclamacoes").alias("qtd_total_reclamacoes"),
        col("qtd_total_clientes_ccs_scr").alias("qtd_clientes"),
        col("indice").alias("indice_reclamacoes"),
        "nota_ouvidoria",
    )
    consortium_rows = consortia.select(
        "ano",
        (col("semestre") * 2).alias("trimestre"),
        *_build_institution_columns("administradora", CONSORTIUM),
        "qtd_total_reclamacoes",
        col("qtd_clientes_consorciados").alias("qtd_clientes"),
        col("indice").alias("indice_reclamacoes"),
    )
    return union_by_name([bank_rows, consortium_rows])


def build_irregularity_rows(irregularities: DataFrame) -> DataFrame:
    return irregularities.select(
        *QUARTER,
        *_build_institution_columns("instituicao_financeira", BANK),
        col("irregularidade").alias("descricao_irregularidade"),
        col("qtd_procedentes").alias("qtd_ocorrencias"),
    )


def star_dim_institution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load every bank and consortium administrator into the institution dimension with a stable surrogate key."""
    workspace = Workspace(spark, data_dir, warehouse)
    institutions = union_by_name(
        [
            workspace.raw(BANK_COMPLAINTS).select(
                *_build_institution_columns("instituicao_financeira", BANK)
            ),
            workspace.raw(BANK_IRREGULARITIES).select(
                *_build_institution_columns("instituicao_financeira", BANK)
            ),
            workspace.raw(CONSORTIUM_COMPLAINTS).select(
                *_build_institution_columns("administradora_de_consorcio", CONSORTIUM)
            ),
        ]
    )
    dim_df = DIM_INSTITUTION.extend(workspace.warehouse, institutions)
    require_unique(dim_df, [DIM_INSTITUTION.key], DIM_INSTITUTION.table)
    return dim_df


def star_fact_service(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the fact table of complaints, clients and grades by time, institution and risk class."""
    workspace = Workspace(spark, data_dir, warehouse)
    flat_df = build_service_rows(
        unranked_risk(workspace), workspace.clean(CONSORTIUM_COMPLAINTS)
    )
    return write_star_schema(
        workspace.warehouse,
        "gold_fact_service",
        flat_df,
        (DIM_TIME, DIM_INSTITUTION, DIM_RISK),
    )


def star_fact_irregularities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the fact table of upheld bank complaints by time, institution and irregularity."""
    workspace = Workspace(spark, data_dir, warehouse)
    flat_df = build_irregularity_rows(workspace.clean(BANK_IRREGULARITIES))
    dimensions = (DIM_TIME, DIM_INSTITUTION, DIM_IRREGULARITY)
    joined = write_star_schema(
        workspace.warehouse, "gold_fact_irregularities", flat_df, dimensions
    )
    return joined.drop("tipo_instituicao")


def _build_institution_columns(name_col: str, institution_type: str) -> list[Column]:
    return [
        trim(name_col).alias("nome_instituicao"),
        lit(institution_type).alias("tipo_instituicao"),
    ]
