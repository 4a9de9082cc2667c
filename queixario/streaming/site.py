"""Streaming ingestion of site files into the bronze tables and the audit log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from queixario.functions.numbers import read_int
from queixario.operators.columns import union_by_name
from queixario.plans.bronze.audit import audit_entries
from queixario.plans.bronze.site import SITE_TABLES, SiteTable
from queixario.session import run_concurrently
from queixario.sources import drop
from queixario.sources.landing import stream_table
from queixario.storage.catalog import AUDIT_LOG
from queixario.storage.scratch import cached
from queixario.storage.updates import BUCKET, KeyedTable, append_missing
from queixario.storage.warehouse import Warehouse
from queixario.streaming.runner import run_stream
from queixario.workspace import Workspace


def ingest_files(warehouse: Warehouse, classified: DataFrame) -> None:
    """Upsert each file's records into the bronze table for its type, then add new files to the audit log."""

    def upsert_table(table: SiteTable) -> None:
        # The published year is free text, so parse it to an integer for use as a partition column.
        batch_df = table.records(classified).withColumn("_year", read_int(col("ano")))
        if warehouse.exists(table.name):
            existing_df = warehouse.read(table.name)
            if "_year" not in existing_df.columns:
                warehouse.replace(
                    table.name, existing_df.withColumn("_year", read_int(col("ano")))
                )
            batch_df = union_by_name([batch_df, existing_df.drop(BUCKET).limit(0)])
        with cached(table.arranged(batch_df)) as updates_df:
            KeyedTable(
                warehouse, table.name, table.key, ("_year", table.period_numbers[0])
            ).merge_latest(updates_df)

    run_concurrently(
        warehouse.spark, (partial(upsert_table, table) for table in SITE_TABLES)
    )
    append_missing(warehouse, AUDIT_LOG, audit_entries(classified), ["path"])


def stream_site_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest site files into the four bronze tables as they arrive, and return the audit log."""
    workspace = Workspace(spark, data_dir, warehouse)
    classified_df = drop.classify(stream_table(spark, data_dir, "site_files"))
    return run_stream(
        workspace.warehouse,
        AUDIT_LOG,
        classified_df,
        partial(ingest_files, workspace.warehouse),
        every,
    )
