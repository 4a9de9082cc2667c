"""Data dictionary for the warehouse tables, generated from catalog metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from queixario.operators.columns import union_by_name
from queixario.pipelines.rebuild import full_rebuild
from queixario.plans.bronze.documents import DOCUMENTATION, NESTED_LISTS
from queixario.plans.silver.tables import CLEAN_TABLES
from queixario.sources.delimited import get_header_name
from queixario.sources.lineage import ROW_ID
from queixario.sources.responses import REQUEST_METADATA_COLUMNS
from queixario.storage.catalog import get_layer
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

# Non-lineage columns that are stored in the bronze tables but not returned by their jobs.
_EXCLUDED_COLUMNS = {
    "bronze_bank_complaints": [REQUEST_METADATA_COLUMNS["periodicidade"]],
    "bronze_consortium_complaints": [REQUEST_METADATA_COLUMNS["periodicidade"]],
    "bronze_ombudsman": list(REQUEST_METADATA_COLUMNS.values()),
    DOCUMENTATION: NESTED_LISTS,
}


def data_dictionary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List each column of the warehouse tables with its catalog type, comment and non-null count.

    Existing tables are not modified. An empty warehouse is rebuilt first, and one that is not registered in
    the catalog gets its own schemas there. Internal columns that are only needed for updates are excluded.
    """
    warehouse = Workspace(spark, data_dir, warehouse).warehouse.in_catalog()
    if not warehouse.tables():
        full_rebuild(spark, data_dir, warehouse)
    return union_by_name(
        _describe_table(warehouse, table) for table in warehouse.tables()
    )


def _describe_table(warehouse: Warehouse, table: str) -> DataFrame:
    df = warehouse.read(table)
    df = next(
        (
            clean_table.shown(df)
            for clean_table in CLEAN_TABLES
            if clean_table.name == table
        ),
        df,
    )
    included_cols = set(df.columns).difference(
        [ROW_ID], _EXCLUDED_COLUMNS.get(table, ())
    )
    # An extra column keeps its stored name if its header name would collide with an included column.
    display_names = {
        name: name if get_header_name(name) in included_cols else get_header_name(name)
        for name in included_cols
    }
    column_entries = (
        struct(
            lit(display_names[column.name]).alias("coluna"),
            lit(column.dataType).alias("tipo_dado"),
            count(column.name).alias("preenchidos"),
            lit(column.description).alias("comentario"),
        )
        for column in warehouse.catalog.columns(table)
        if column.name in included_cols
        and not get_header_name(column.name).startswith("_")
    )
    table_id_cols = lit(get_layer(table)).alias("camada"), lit(table).alias("tabela")
    return df.agg(array(*column_entries).alias("columns")).select(
        *table_id_cols, inline("columns")
    )
