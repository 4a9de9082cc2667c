"""Jobs that each build one silver table from its raw rows.

Text is trimmed and numbers are parsed; unparseable values become null and their rows are kept.
Rows are deduplicated by business key, keeping the most recently loaded one.
"""

from pyspark.sql import DataFrame, SparkSession

from queixario.operators.checks import require_unique
from queixario.operators.cleaning import CleanTable
from queixario.plans.silver import tables
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace


def silver_bank_complaints(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest typed complaint metrics for each institution and quarter."""
    table = tables.BANK_COMPLAINTS
    silver_df = _build_silver_table(table, Workspace(spark, data_dir, warehouse))
    require_unique(silver_df, table.key, table.name)
    return silver_df


def silver_ombudsman(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest typed ombudsman report for each institution and period."""
    return _build_silver_table(tables.OMBUDSMAN, Workspace(spark, data_dir, warehouse))


def silver_consortium_complaints(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest typed complaint metrics for each administrator and semester."""
    return _build_silver_table(
        tables.CONSORTIUM_COMPLAINTS, Workspace(spark, data_dir, warehouse)
    )


def silver_bank_irregularities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest typed bank irregularities, with a single upheld count column for both file layouts."""
    return _build_silver_table(
        tables.BANK_IRREGULARITIES, Workspace(spark, data_dir, warehouse)
    )


def silver_consortium_irregularities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest typed counts for each administrator, irregularity and semester."""
    return _build_silver_table(
        tables.CONSORTIUM_IRREGULARITIES, Workspace(spark, data_dir, warehouse)
    )


def silver_conglomerate_complaints(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest typed complaint metrics for each conglomerate member and quarter."""
    return _build_silver_table(
        tables.CONGLOMERATE_COMPLAINTS, Workspace(spark, data_dir, warehouse)
    )


def silver_irregularity_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the catalog of irregularities in effect for each quarter and semester."""
    return _build_silver_table(
        tables.IRREGULARITY_CATALOG, Workspace(spark, data_dir, warehouse)
    )


def _build_silver_table(table: CleanTable, workspace: Workspace) -> DataFrame:
    return table.shown(
        workspace.warehouse.replace(
            table.name, table.latest_of_stored(workspace.raw(table))
        )
    )
