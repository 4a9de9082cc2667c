"""Top irregularities per quarter, updated as loads and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from queixario.functions.numbers import decimal_sum, total
from queixario.functions.periods import QUARTER
from queixario.operators.ranking import top_n_per_group
from queixario.plans.gold.irregularities import BY_UPHELD_IN_QUARTER
from queixario.plans.silver.tables import BANK_IRREGULARITIES
from queixario.sources.landing import stream_table
from queixario.sources.lineage import LOADED_AT, ROW_ID
from queixario.storage.partitions import Partitions
from queixario.storage.updates import BUCKET, KeyedTable, by_partition
from queixario.storage.warehouse import Warehouse
from queixario.streaming.runner import run_stream
from queixario.workspace import Workspace

LIVE_TOP_LIST = "gold_live_top_irregularities"
WATCHED_IRREGULARITIES = "silver_watched_irregularities"
SUBTOTALS = "silver_irregularity_subtotals"


def compute_bucket_subtotals(df: DataFrame) -> DataFrame:
    # All other key columns are grouping columns, so a plain count of institutions equals a distinct count.
    return df.groupBy(*QUARTER, BUCKET, "irregularidade").agg(
        count("instituicao_financeira").alias("qtd_instituicoes"),
        decimal_sum("qtd_procedentes").alias("total_procedentes"),
        decimal_sum("qtd_total").alias("total_reclamacoes"),
    )


def get_top_irregularities(subtotals_df: DataFrame, n: int = 10) -> DataFrame:
    sums = (
        total(name).alias(name)
        for name in ("qtd_instituicoes", "total_procedentes", "total_reclamacoes")
    )
    return top_n_per_group(
        subtotals_df.groupBy(*QUARTER, "irregularidade").agg(*sums),
        BY_UPHELD_IN_QUARTER,
        n,
    )


def stream_top_irregularities(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the top ten irregularities per quarter as loads and corrections arrive.

    Corrections replace earlier values instead of adding to them, so a running sum would be wrong. The
    latest record per key is stored instead, along with subtotals per bucket. Each micro-batch re-aggregates
    only the changed buckets, then rebuilds the affected quarters' rankings from the subtotals.
    """
    warehouse = Workspace(spark, data_dir, warehouse).warehouse
    key = BANK_IRREGULARITIES.key

    def update_rankings(df: DataFrame, partitions: Partitions) -> None:
        warehouse.replace_partitions(
            SUBTOTALS,
            by_partition(compute_bucket_subtotals(df), partitions),
            partitions,
        )
        quarters = (
            Partitions(QUARTER)
            if partitions.paths is None
            else Partitions.present_in(df, QUARTER)
        )
        rankings_df = get_top_irregularities(warehouse.read(SUBTOTALS, quarters))
        warehouse.replace_partitions(LIVE_TOP_LIST, rankings_df, quarters)

    state_table = KeyedTable(
        warehouse, WATCHED_IRREGULARITIES, key, QUARTER, derive=update_rankings
    )
    typed_df = BANK_IRREGULARITIES.typed(
        stream_table(spark, data_dir, BANK_IRREGULARITIES.source)
    )
    counts_df = typed_df.select(*key, "qtd_procedentes", "qtd_total", LOADED_AT, ROW_ID)
    return run_stream(
        warehouse, LIVE_TOP_LIST, counts_df, state_table.merge_latest, every
    )
