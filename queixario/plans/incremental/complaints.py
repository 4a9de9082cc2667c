"""Incremental loads of the complaint tables from a drop folder or a new extraction.

Each job bootstraps its table from previous loads if it does not exist in the warehouse yet. Changes
are applied in a single write, so a job can safely be interrupted and rerun at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from queixario.functions.periods import QUARTER
from queixario.operators.dedup import keep_latest
from queixario.operators.joins import join_lookup, join_null_safe
from queixario.plans.gold.complaints import (
    VOLUME_RANKING,
    COMPLAINT_RANKING,
    compute_complaint_metrics,
    gold_complaint_ranking,
    ranked_by_volume,
)
from queixario.plans.quality.reconcile import BANKS, CONSORTIA, SharedSubject
from queixario.plans.silver.tables import BANK_COMPLAINTS
from queixario.sources import responses
from queixario.sources.lineage import LOADED_AT
from queixario.storage.partitions import Partitions
from queixario.storage.scratch import cached, materialised
from queixario.storage.updates import KeyedTable, append_missing
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace


def append_missing_records(
    warehouse: Warehouse, subject: SharedSubject, classified_files: DataFrame
) -> DataFrame:
    """Append and return the latest drop folder record for each key missing from the bronze table."""
    candidates = keep_latest(subject.site_rows(classified_files), subject.raw_key)
    appended = append_missing(
        warehouse, subject.table.bronze_name, candidates, subject.raw_key
    )
    return appended.select(
        *subject.kind.columns, "periodo_extracao", "arquivo_origem", LOADED_AT
    )


def upsert_complaints(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert an extraction's latest rows into the silver table and return the table with each row's merge action."""
    table = BANK_COMPLAINTS.name
    key = BANK_COMPLAINTS.key
    changes = KeyedTable(warehouse, table, key, QUARTER).upsert_newer(batch)
    merged = join_null_safe(
        BANK_COMPLAINTS.shown(warehouse.read(table)), changes, key, "left"
    )
    action = (
        when(col("is_new"), "inserido")
        .when(~col("is_new"), "atualizado")
        .otherwise("mantido")
    )
    return merged.withColumn("acao", action).drop("is_new")


def add_to_ranking(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Insert cleaned rows with new keys into the ranking table and re-rank only the affected quarters.

    Returns the full ranking with each row's previous rank and whether its quarter was recomputed.
    """
    key = BANK_COMPLAINTS.key
    rank_col = VOLUME_RANKING.name
    previous = warehouse.read(COMPLAINT_RANKING).select(
        *key, col(rank_col).alias("ranking_anterior")
    )
    new_rows = materialised(
        join_null_safe(compute_complaint_metrics(batch), previous, key, "left_anti")
    )
    affected_partitions = Partitions.present_in(new_rows, QUARTER)
    rows_to_rank = (
        warehouse.read(COMPLAINT_RANKING, affected_partitions)
        .drop(rank_col)
        .unionByName(new_rows)
    )
    warehouse.replace_partitions(
        COMPLAINT_RANKING, ranked_by_volume(rows_to_rank), affected_partitions
    )

    recomputed = new_rows.select(*QUARTER).distinct().withColumn("refeito", lit(True))
    current = warehouse.read(COMPLAINT_RANKING).select(
        *QUARTER, "instituicao_financeira", "qtd_reclamacoes", rank_col
    )
    return join_lookup(
        join_null_safe(current, previous, key, "left"), recomputed, QUARTER, "left"
    ).fillna(False)


def append_complementary_complaints(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Backfill bronze bank complaints from the drop folder without loading any key twice."""
    workspace = Workspace(spark, data_dir, warehouse, drop_folder)
    return _append_drop(BANKS, workspace)


def append_complementary_consortium_complaints(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Backfill bronze consortium complaints from the drop folder without loading any key twice."""
    workspace = Workspace(spark, data_dir, warehouse, drop_folder)
    return _append_drop(CONSORTIA, workspace)


def upsert_silver_complaints(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the landed bank responses into the silver table; only strictly newer rows replace existing ones."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = BANK_COMPLAINTS
    if not workspace.warehouse.exists(table.name):
        KeyedTable(workspace.warehouse, table.name, table.key, QUARTER).merge_latest(
            table.typed(workspace.raw(table))
        )
    extraction = responses.extract_bank_rows(
        responses.parse_bank_responses(workspace.landed("api_responses"))
    )
    with cached(table.latest(extraction)) as batch:
        return upsert_complaints(workspace.warehouse, batch)


def refresh_complaint_ranking(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Add new institutions from the drop folder to the ranking, overwriting only the affected quarter partitions."""
    workspace = Workspace(spark, data_dir, warehouse, drop_folder)
    if not workspace.warehouse.exists(COMPLAINT_RANKING):
        gold_complaint_ranking(spark, data_dir, workspace.warehouse)
    classified_files = workspace.classified_files()
    return add_to_ranking(
        workspace.warehouse, BANK_COMPLAINTS.clean(BANKS.site_rows(classified_files))
    )


def _append_drop(subject: SharedSubject, workspace: Workspace) -> DataFrame:
    table = subject.table
    if not workspace.warehouse.exists(table.bronze_name):
        workspace.warehouse.replace(table.bronze_name, workspace.landed(table.source))
    return append_missing_records(
        workspace.warehouse, subject, workspace.classified_files()
    )
