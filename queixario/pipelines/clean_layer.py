"""Silver layer build step shared by both ingestion routes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from queixario.operators.checks import require_unique
from queixario.operators.cleaning import CleanTable
from queixario.plans.quality.loads import quarantine_rejects
from queixario.session import run_concurrently
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

RawTables = Sequence[tuple[CleanTable, DataFrame]]


def read_bronze_tables(warehouse: Warehouse, tables: Sequence[CleanTable]) -> RawTables:
    return [(table, warehouse.read(table.bronze_name)) for table in tables]


def read_silver_table(warehouse: Warehouse, table: CleanTable) -> DataFrame:
    return table.shown(warehouse.read(table.name))


def build_missing_tables(work: Workspace, tables: Sequence[CleanTable]) -> None:
    """Build the silver tables that do not yet exist in the warehouse from their raw rows."""

    def get_latest_records(table: CleanTable) -> DataFrame:
        return table.latest_of_stored(work.raw(table))

    missing_tables = (
        table for table in tables if not work.warehouse.exists(table.name)
    )
    work.warehouse.replace_all(
        {table.name: partial(get_latest_records, table) for table in missing_tables}
    )


def build_clean_tables(
    warehouse: Warehouse, route: str, raw_tables: RawTables, strict: bool = False
) -> None:
    """Write and validate the silver tables, and quarantine values that could not be parsed.

    If `strict`, an unparseable value fails the run before any silver table is overwritten.
    """

    def build_table(table: CleanTable, raw_df: DataFrame) -> None:
        require_unique(
            warehouse.replace(table.name, table.latest_of_stored(raw_df)),
            table.key,
            table.name,
        )

    quarantine = partial(
        quarantine_rejects, warehouse, f"{route}_rejected_cells", raw_tables, strict
    )
    actions = [partial(build_table, table, raw_df) for table, raw_df in raw_tables]
    if strict:
        quarantine()
    else:
        actions.append(quarantine)
    run_concurrently(warehouse.spark, actions)
