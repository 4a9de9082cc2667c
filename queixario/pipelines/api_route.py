"""Bronze, silver and gold pipeline from landed API responses to rankings and risk classifications."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from queixario.functions.periods import QUARTER
from queixario.operators.checks import null_profile
from queixario.pipelines.clean_layer import (
    RawTables,
    build_clean_tables,
    build_missing_tables,
    read_silver_table,
    read_bronze_tables,
)
from queixario.pipelines.stages import Stage, run_stages, stages_from
from queixario.plans.bronze import api
from queixario.plans.dashboards.ombudsman import grade_coverage, risk_spread
from queixario.plans.gold import complaints, ombudsman, risk
from queixario.plans.silver.tables import (
    BANK_COMPLAINTS,
    CONSORTIUM_COMPLAINTS,
    API_TABLES,
    OMBUDSMAN,
)
from queixario.session import run_concurrently
from queixario.sources.responses import QUARTERS, YEARS
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

log = logging.getLogger(__name__)

BRONZE_TABLES = tuple(table.bronze_name for table in API_TABLES)
SILVER_TABLES = tuple(table.name for table in API_TABLES)
GOLD_TABLES = (
    "gold_complaint_ranking",
    "gold_complaint_annual_summary",
    "gold_ombudsman_ranking",
    "gold_ombudsman_annual_summary",
    "gold_consortium_ranking",
    "gold_consortium_annual_summary",
    "gold_complaint_risk",
    "gold_sector_comparison",
)


def load_bronze(work: Workspace, years: Sequence[int], quarters: Sequence[int]) -> None:
    """Write the three bronze tables and report the periods with and without data."""
    warehouse = work.warehouse
    responses = work.landed("api_responses")
    warehouse.create_layers(["bronze"])

    def load_available_periods() -> None:
        writers = (api.store_ombudsman, api.store_consortium_complaints)
        bronze_dfs = run_concurrently(
            work.spark, (partial(writer, warehouse, responses) for writer in writers)
        )
        warehouse.report(
            "offered_period_coverage", api.offer_coverage(responses, *bronze_dfs)
        )

    def load_quarters() -> None:
        bronze_df = api.store_bank_complaints(warehouse, responses, years, quarters)
        periods_df = bronze_df.select(
            col("ano_extracao").alias("ano"), col("periodo_extracao").alias("periodo")
        )
        coverage_df = api.quarter_coverage(
            responses, periods_df.withColumn("linhas", lit(1)), years, quarters
        )
        warehouse.report("quarter_coverage", coverage_df)

    run_concurrently(work.spark, [load_available_periods, load_quarters])
    for table in BRONZE_TABLES:
        if warehouse.read(table).isEmpty():
            log.warning("%s is empty: no readable response was found for it", table)


def build_silver(
    warehouse: Warehouse, raw_tables: RawTables, strict: bool = False
) -> None:
    build_clean_tables(warehouse, "api", raw_tables, strict)
    bank_df = read_silver_table(warehouse, BANK_COMPLAINTS)
    warehouse.report_all(
        complaint_columns=null_profile(bank_df),
        complaint_rows_per_quarter=bank_df.groupBy(*QUARTER).agg(
            count("*").alias("registros")
        ),
    )


def build_gold(warehouse: Warehouse) -> None:
    bank_df = read_silver_table(warehouse, BANK_COMPLAINTS)
    ombudsman_df = read_silver_table(warehouse, OMBUDSMAN)
    consortium_df = read_silver_table(warehouse, CONSORTIUM_COMPLAINTS)
    table_builders = {
        "gold_complaint_annual_summary": partial(
            complaints.complaint_annual_summary, bank_df
        ),
        "gold_ombudsman_ranking": partial(ombudsman.ombudsman_ranking, ombudsman_df),
        "gold_ombudsman_annual_summary": partial(
            ombudsman.ombudsman_annual_summary, ombudsman_df
        ),
        "gold_consortium_ranking": partial(
            complaints.consortium_ranking, consortium_df
        ),
        "gold_consortium_annual_summary": partial(
            complaints.consortium_annual_summary, consortium_df
        ),
    }
    risk_df, _ = run_concurrently(
        warehouse.spark,
        [
            partial(build_risk, warehouse),
            partial(warehouse.replace_all, table_builders),
        ],
    )
    ranking_dfs = warehouse.read("gold_complaint_ranking"), warehouse.read(
        "gold_consortium_ranking"
    )
    write_comparison = partial(
        warehouse.replace,
        "gold_sector_comparison",
        complaints.compare_sectors(*ranking_dfs),
    )
    reports = {
        "ombudsman_coverage": grade_coverage(risk_df),
        "risk_distribution": risk_spread(risk_df),
    }
    run_concurrently(
        warehouse.spark, [write_comparison, partial(warehouse.report_all, **reports)]
    )


def build_risk(warehouse: Warehouse) -> DataFrame:
    """Write the complaint ranking and the risk table derived from it."""
    ranking_df = complaints.write_complaint_ranking(
        warehouse, read_silver_table(warehouse, BANK_COMPLAINTS)
    )
    return warehouse.replace(
        "gold_complaint_risk",
        risk.complaint_risk(ranking_df, read_silver_table(warehouse, OMBUDSMAN)),
    )


def api_stages(
    work: Workspace, years: Sequence[int], quarters: Sequence[int], strict: bool
) -> list[Stage]:
    def run_silver() -> None:
        build_silver(
            work.warehouse, read_bronze_tables(work.warehouse, API_TABLES), strict
        )

    return [
        Stage(
            "api_bronze_load",
            BRONZE_TABLES,
            partial(load_bronze, work, years, quarters),
        ),
        Stage("api_silver_build", SILVER_TABLES, run_silver),
        Stage("api_gold_build", GOLD_TABLES, partial(build_gold, work.warehouse)),
    ]


def api_bronze_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    years: Sequence[int] = YEARS,
    quarters: Sequence[int] = QUARTERS,
) -> DataFrame:
    """Load the landed responses into the three bronze API tables and return their row counts."""
    work = Workspace(
        spark, data_dir, warehouse or Warehouse.scratch(spark).in_catalog()
    )
    load_bronze(work, years, quarters)
    return work.warehouse.row_counts(BRONZE_TABLES)


def api_silver_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and validate the three silver API tables from the raw rows, without re-extracting."""
    work = Workspace(spark, data_dir, warehouse)
    build_silver(
        work.warehouse, [(table, work.raw(table)) for table in API_TABLES], strict
    )
    return work.warehouse.row_counts(SILVER_TABLES)


def api_gold_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the eight gold API tables from the stored silver tables and return their row counts.

    Any silver table missing from the warehouse is built first.
    """
    work = Workspace(spark, data_dir, warehouse)
    build_missing_tables(work, API_TABLES)
    build_gold(work.warehouse)
    return work.warehouse.row_counts(GOLD_TABLES)


def api_to_risk_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    from_layer: str = "bronze",
    fresh: bool = False,
) -> DataFrame:
    """Process the bank and ombudsman responses through all three layers and return the risk table.

    Each layer reads only the stored output of the previous one, so a later run can set
    `from_layer` to 'silver' or 'gold' to avoid rereading the responses.
    """
    work = Workspace(spark, data_dir, warehouse)
    tables = (BANK_COMPLAINTS, OMBUDSMAN)

    def run_bronze() -> None:
        writers = (api.store_bank_complaints, api.store_ombudsman)
        run_concurrently(
            spark,
            (
                partial(writer, work.warehouse, work.landed("api_responses"))
                for writer in writers
            ),
        )

    def run_silver() -> None:
        build_clean_tables(
            work.warehouse, "risk", read_bronze_tables(work.warehouse, tables)
        )

    stages = [
        Stage("bronze", [table.bronze_name for table in tables], run_bronze),
        Stage("silver", [table.name for table in tables], run_silver),
        Stage(
            "gold",
            ["gold_complaint_ranking", "gold_complaint_risk"],
            partial(build_risk, work.warehouse),
        ),
    ]
    inputs = work.input_state("api_responses"), from_layer
    run_stages(
        work.warehouse,
        "api_to_risk_table",
        stages_from(stages, from_layer),
        inputs,
        fresh=fresh,
    )
    return work.warehouse.read("gold_complaint_risk").select(
        *QUARTER,
        "instituicao_financeira",
        "categoria",
        "qtd_reclamacoes",
        "indice",
        "taxa_reclamacoes_por_milhao",
        "ranking_reclamacoes",
        "nota_ouvidoria",
        "classificacao_risco",
        "data_carga",
    )
