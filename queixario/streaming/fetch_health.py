"""Daily extraction health metrics, updated as API responses arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, zeroifnull

from queixario.sources.landing import stream_table
from queixario.storage.warehouse import Warehouse
from queixario.streaming.runner import run_stream
from queixario.workspace import Workspace

FETCH_HEALTH = "gold_fetch_health"


def count_daily_outcomes(responses_df: DataFrame) -> DataFrame:
    """Count non-empty, empty and failed responses per day and endpoint. Timeouts (null status) count as failed."""
    body_size = zeroifnull(length("body"))
    status = col("status")
    non_empty_count = count_if((status == 200) & (body_size > 0))
    success_count = count_if(status.isin(200, 204))
    return responses_df.groupBy(
        col("fetched_at").cast("date").cast("timestamp_ntz").alias("dia"), "endpoint"
    ).agg(
        count("*").alias("respostas"),
        non_empty_count.alias("com_conteudo"),
        (success_count - non_empty_count).alias("vazias"),
        (count("*") - success_count).alias("falhas"),
        F.sum(body_size).alias("total_bytes"),
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts of non-empty, empty and failed responses per endpoint to help detect outages.

    The running counts are held in Spark's state store, one row per day and endpoint. Each micro-batch
    emits updated totals for the affected days, which are upserted into the table.
    """
    workspace = Workspace(spark, data_dir, warehouse)

    def upsert_counts(counts_df: DataFrame) -> None:
        if workspace.warehouse.exists(FETCH_HEALTH):
            unchanged_df = workspace.warehouse.read(FETCH_HEALTH).join(
                counts_df, ["dia", "endpoint"], "left_anti"
            )
            counts_df = unchanged_df.unionByName(counts_df)
        workspace.warehouse.replace(FETCH_HEALTH, counts_df)

    outcomes_df = count_daily_outcomes(stream_table(spark, data_dir, "api_responses"))
    return run_stream(
        workspace.warehouse,
        FETCH_HEALTH,
        outcomes_df,
        upsert_counts,
        every,
        output_mode="update",
    )
