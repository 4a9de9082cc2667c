"""Data coverage reports: summary statistics for each silver table and period coverage by source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from queixario.functions.numbers import total
from queixario.functions.periods import QUARTER, SEMESTER_COLUMNS
from queixario.operators.cleaning import CleanTable
from queixario.operators.columns import union_by_name
from queixario.plans.quality.reconcile import BANKS, CONSORTIA, SharedSubject
from queixario.plans.silver.tables import CLEAN_TABLES
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

# Period, institution and upheld count columns across the silver tables; each table has only a subset.
_PERIOD_COLUMNS = {*QUARTER, *SEMESTER_COLUMNS, "periodo", "tipo_periodo"}
_FIRM_COLUMNS = ("instituicao_financeira", "administradora")
_UPHELD_COLUMNS = (
    "qtd_procedentes",
    "qtd_reclamacoes_procedentes",
    "qtd_reclamacoes_reguladas_procedentes",
    "qtd_reclamacoes_proc_ouvidoria",
)


def summarize_table(table: CleanTable, df: DataFrame) -> DataFrame:
    """Return a one-row summary of a silver table. Distinct counts exclude nulls and partially null periods."""

    def coalesce_existing(names: tuple[str, ...], data_type: str) -> Column:
        return coalesce(
            *(name for name in names if name in df.columns), lit(None).cast(data_type)
        )

    return df.agg(
        lit(table.name).alias("tabela"),
        count("*").alias("registros"),
        count_distinct(*(name for name in table.key if name in _PERIOD_COLUMNS)).alias(
            "periodos"
        ),
        F.min("ano").alias("primeiro_ano"),
        F.max("ano").alias("ultimo_ano"),
        count_distinct(coalesce_existing(_FIRM_COLUMNS, "string")).alias(
            "qtd_instituicoes"
        ),
        count_distinct(coalesce_existing(("irregularidade",), "string")).alias(
            "qtd_tipos_irregularidade"
        ),
        total(coalesce_existing(_UPHELD_COLUMNS, "bigint")).alias("total_procedentes"),
    )


def compare_source_coverage(
    subject: SharedSubject, classified_files: DataFrame, api_df: DataFrame
) -> DataFrame:
    """Count the institutions in both sources, only in the API and only on the site, per parsed period."""
    table = subject.table
    keys_by_source = union_by_name(
        table.typed(raw_df).select(*table.key, lit(from_api).alias("from_api"))
        for raw_df, from_api in (
            (api_df, True),
            (subject.site_rows(classified_files), False),
        )
    )
    in_api = col("in_api")
    in_site = col("in_site")
    return (
        keys_by_source.groupBy(*table.key)
        .agg(
            bool_or("from_api").alias("in_api"),
            bool_or(~col("from_api")).alias("in_site"),
        )
        .groupBy(
            lit(table.source).alias("tabela"),
            "ano",
            col(subject.period).alias("periodo"),
        )
        .agg(
            count_if(in_api & in_site).alias("em_ambas"),
            count_if(~in_site).alias("so_na_api"),
            count_if(~in_api).alias("so_no_site"),
        )
    )


def silver_overview(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one summary row per silver table with counts of rows, periods, institutions and upheld complaints."""
    workspace = Workspace(spark, data_dir, warehouse)
    return union_by_name(
        summarize_table(table, workspace.clean(table)) for table in CLEAN_TABLES
    )


def source_coverage(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Compare API and drop folder coverage per period to identify where files are needed."""
    workspace = Workspace(spark, data_dir, warehouse, drop_folder)
    classified_files = workspace.classified_files()
    return union_by_name(
        compare_source_coverage(subject, classified_files, workspace.raw(subject.table))
        for subject in (BANKS, CONSORTIA)
    )
