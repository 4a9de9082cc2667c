"""Full rebuild of the warehouse from the landed API responses and files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from queixario.pipelines.api_route import api_stages
from queixario.pipelines.site_route import site_stages
from queixario.pipelines.stages import Stage, run_stages
from queixario.plans.bronze.documents import DOCUMENTATION, bronze_documentation
from queixario.sources.responses import QUARTERS, YEARS
from queixario.storage.catalog import get_layer
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_folder: str | None = None,
    years: Sequence[int] = YEARS,
    quarters: Sequence[int] = QUARTERS,
    strict: bool = False,
    stage: str | None = None,
    fresh: bool = False,
) -> DataFrame:
    """Reset the bronze, silver and gold layers, rebuild all 30 tables, and return their row counts by layer.

    An interrupted run resumes at its first incomplete stage, without resetting the layers again,
    unless `fresh` is set or any input file has changed since. With `stage`, only that stage runs and
    only its tables are counted.
    """
    warehouse = warehouse or Warehouse.scratch(spark).in_catalog()
    workspace = Workspace(spark, data_dir, warehouse, drop_folder)
    load_documents = partial(
        bronze_documentation, spark, data_dir, warehouse, drop_folder
    )
    stages = [
        Stage("layer_setup", [], warehouse.reset),
        *api_stages(workspace, years, quarters, strict),
        *site_stages(workspace, strict),
        Stage("bronze_documentation", [DOCUMENTATION], load_documents),
    ]
    inputs = (
        workspace.input_state("api_responses", "site_files", "document_replies"),
        list(years),
        list(quarters),
    )
    tables = run_stages(warehouse, "full_rebuild", stages, inputs, stage, fresh)
    if not tables:
        return spark.createDataFrame(
            [], "camada string, tabela string, registros bigint"
        )
    layer_by_table = map_from_arrays(
        lit(tables), lit([get_layer(table) for table in tables])
    )
    return warehouse.row_counts(tables).select(
        layer_by_table[col("tabela")].alias("camada"), "tabela", "registros"
    )
