"""Streaming updates to the silver bank complaints table and the risk watchlist."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from queixario.functions.classes import RISK_CLASSES
from queixario.functions.periods import QUARTER
from queixario.plans.gold.risk import with_risk
from queixario.plans.silver.tables import BANK_COMPLAINTS, OMBUDSMAN, complaint_volume
from queixario.sources.landing import stream_table
from queixario.sources.lineage import LOADED_AT, ROW_ID
from queixario.storage.partitions import Partitions
from queixario.storage.updates import BUCKET, KeyedTable, by_partition
from queixario.storage.warehouse import Warehouse
from queixario.streaming.runner import run_stream
from queixario.workspace import Workspace

WATCHLIST = "gold_risk_watchlist"
WATCHED_VOLUMES = "silver_watched_volumes"
WATCHED_CLASSES = RISK_CLASSES[:2]


def build_watchlist(volumes_df: DataFrame, ombudsman_df: DataFrame) -> DataFrame:
    high_risk_df = with_risk(volumes_df, ombudsman_df).filter(
        col("classificacao_risco").isin(*WATCHED_CLASSES)
    )
    metric_columns = "qtd_reclamacoes", "nota_ouvidoria", "classificacao_risco"
    return high_risk_df.select(
        *QUARTER, "instituicao_financeira", *metric_columns, LOADED_AT, BUCKET
    )


def stream_silver_complaints(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming raw bank complaints into the silver table, rewriting only the changed buckets."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = BANK_COMPLAINTS
    target_table = KeyedTable(workspace.warehouse, table.name, table.key, QUARTER)
    typed_df = table.typed(stream_table(spark, data_dir, table.source))
    return table.shown(
        run_stream(
            workspace.warehouse, table.name, typed_df, target_table.merge_latest, every
        )
    )


def stream_risk_watchlist(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the watchlist of critical and high-risk institutions per quarter.

    The latest volume is also stored for every key, whether or not it is on the watchlist. This prevents
    a late-arriving older load from restoring an entry that a newer load removed.
    """
    workspace = Workspace(spark, data_dir, warehouse)
    key = BANK_COMPLAINTS.key

    def update_watchlist(
        ombudsman_df: DataFrame, volumes_df: DataFrame, partitions: Partitions
    ) -> None:
        quarter_filter = Partitions.present_in(volumes_df, QUARTER).hold_row()
        watchlist_df = build_watchlist(
            volumes_df,
            ombudsman_df.withColumn("trimestre", col("periodo")).filter(quarter_filter),
        )
        workspace.warehouse.replace_partitions(
            WATCHLIST, by_partition(watchlist_df, partitions), partitions
        )

    typed_df = BANK_COMPLAINTS.typed(
        stream_table(spark, data_dir, BANK_COMPLAINTS.source)
    )
    volumes_df = typed_df.select(
        *key, complaint_volume().alias("qtd_reclamacoes"), LOADED_AT, ROW_ID
    )
    with workspace.held(OMBUDSMAN) as ombudsman_df:
        state_table = KeyedTable(
            workspace.warehouse,
            WATCHED_VOLUMES,
            key,
            QUARTER,
            derive=partial(update_watchlist, ombudsman_df),
        )
        return run_stream(
            workspace.warehouse, WATCHLIST, volumes_df, state_table.merge_latest, every
        ).drop(BUCKET)
