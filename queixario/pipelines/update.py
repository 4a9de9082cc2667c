"""Incremental load of new API responses and drop folder files, preserving previously loaded data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct

from queixario.functions.periods import QUARTER
from queixario.operators.cleaning import CleanTable
from queixario.operators.columns import union_by_name
from queixario.operators.dedup import keep_latest
from queixario.operators.joins import split_by_keys
from queixario.pipelines import api_route, site_route
from queixario.pipelines.clean_layer import build_missing_tables, read_silver_table
from queixario.plans.bronze.audit import audit_entries
from queixario.plans.bronze.site import SITE_TABLES
from queixario.plans.silver import tables as silver
from queixario.session import run_concurrently
from queixario.sources import responses
from queixario.storage.catalog import AUDIT_LOG
from queixario.storage.scratch import cached, staged
from queixario.storage.updates import KeyedTable
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

GOLD_KEYS = {
    "gold_complaint_ranking": silver.BANK_COMPLAINTS.key,
    "gold_complaint_annual_summary": ("ano", "categoria"),
    "gold_ombudsman_ranking": silver.OMBUDSMAN.key,
    "gold_ombudsman_annual_summary": ("ano", "categoria"),
    "gold_consortium_ranking": silver.CONSORTIUM_COMPLAINTS.key,
    "gold_consortium_annual_summary": ("ano",),
    "gold_complaint_risk": silver.BANK_COMPLAINTS.key,
    "gold_sector_comparison": ("fonte", "ano"),
    "gold_bank_irregularity_ranking": silver.BANK_IRREGULARITIES.key,
    "gold_bank_irregularity_annual_summary": ("ano", "categoria"),
    "gold_top_irregularities": (*QUARTER, "irregularidade"),
    "gold_irregularity_evolution": ("instituicao_financeira", *QUARTER),
    "gold_consortium_irregularity_ranking": silver.CONSORTIUM_IRREGULARITIES.key,
    "gold_consortium_irregularity_annual_summary": ("ano",),
}


def incremental_update(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Upsert new responses and files into the silver tables, rebuild the gold tables, and return change counts.

    A row is written if its key is new or its load time is strictly later; nothing is deleted. Missing
    tables are first built from the earlier loads. The gold tables are always recomputed, so rerunning
    after an interruption at any point produces the same tables.
    """
    workspace = Workspace(spark, data_dir, warehouse)
    warehouse = workspace.warehouse
    build_missing_tables(workspace, silver.CLEAN_TABLES)
    if not all(map(warehouse.exists, GOLD_KEYS)):
        _build_gold(warehouse)
    before = _tables(warehouse)

    with staged(workspace.classified_files(), "layout") as classified:
        upserts = {
            table.name: partial(_upsert_batch, warehouse, table, raw)
            for table, raw in _get_raw_batches(workspace, classified)
        }
        *upsert_results, _ = run_concurrently(
            spark, [*upserts.values(), partial(_log_files, warehouse, classified)]
        )
    _build_gold(warehouse)

    table_keys = {table.name: table.key for table in silver.CLEAN_TABLES} | GOLD_KEYS
    upserted_keys = dict(zip(upserts, upsert_results, strict=True))
    after = _tables(warehouse)
    changes = (
        _diff_table(
            name, before[name], after[name], table_keys[name], upserted_keys.get(name)
        )
        for name in after
    )
    return warehouse.report("incremental_update", union_by_name(changes))


def _get_raw_batches(
    workspace: Workspace, classified: DataFrame
) -> list[tuple[CleanTable, DataFrame]]:
    """Pair each silver table with its batch of new raw rows."""
    api_responses = workspace.landed("api_responses")
    site_batches = {
        bronze.name: keep_latest(
            bronze.records(classified, keep_further=False), bronze.key
        )
        for bronze in SITE_TABLES
    }
    return [
        (
            silver.BANK_COMPLAINTS,
            responses.extract_bank_rows(responses.parse_bank_responses(api_responses)),
        ),
        (silver.OMBUDSMAN, responses.extract_ombudsman_rows(api_responses)),
        (
            silver.CONSORTIUM_COMPLAINTS,
            responses.extract_consortium_rows(api_responses),
        ),
        *((table, site_batches[table.bronze_name]) for table in silver.FROM_SITE),
    ]


def _upsert_batch(warehouse: Warehouse, table: CleanTable, raw: DataFrame) -> DataFrame:
    """Deduplicate and upsert a raw batch, returning the keys of the rows written."""
    with cached(table.latest(raw)) as batch:
        return KeyedTable(warehouse, table.name, table.key, table.period).upsert_newer(
            batch
        )


def _log_files(warehouse: Warehouse, classified: DataFrame) -> None:
    """Upsert audit log entries by path, replacing those of redelivered files and keeping the rest."""
    new_entries = audit_entries(classified)
    retained = (
        [warehouse.read(AUDIT_LOG).join(new_entries, "path", "left_anti")]
        if warehouse.exists(AUDIT_LOG)
        else []
    )
    warehouse.replace(AUDIT_LOG, union_by_name([new_entries, *retained]))


def _build_gold(warehouse: Warehouse) -> None:
    run_concurrently(
        warehouse.spark,
        (partial(route.build_gold, warehouse) for route in (api_route, site_route)),
    )


def _tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    silver_tables = {
        table.name: read_silver_table(warehouse, table) for table in silver.CLEAN_TABLES
    }
    return silver_tables | {name: warehouse.read(name) for name in GOLD_KEYS}


def _diff_table(
    table: str,
    before: DataFrame,
    after: DataFrame,
    key_columns: Sequence[str],
    upserted_keys: DataFrame | None,
) -> DataFrame:
    """Count a table's total, inserted, updated and deleted rows.

    If `upserted_keys` is given, only those rows are compared, since the rest are unchanged.
    """

    def to_key_value(df: DataFrame, alias: str) -> DataFrame:
        if upserted_keys is not None:
            df, _ = split_by_keys(df, upserted_keys, key_columns)
        return df.select(
            struct(*key_columns).alias("key"),
            struct(*after.drop(*key_columns).columns).alias(alias),
        )

    old, new = col("old"), col("new")
    joined = to_key_value(before, "old").join(to_key_value(after, "new"), "key", "full")
    change_counts = joined.agg(
        count_if(old.isNull()).alias("inseridos"),
        count_if(old != new).alias("alterados"),
        count_if(new.isNull()).alias("removidos"),
    )
    return after.agg(
        lit(table).alias("tabela"), count("*").alias("registros")
    ).crossJoin(change_counts)
