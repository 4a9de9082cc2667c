"""Runner for streaming queries that update warehouse tables through `foreachBatch`."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from queixario.storage.scratch import cached
from queixario.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_stream(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> DataFrame:
    """Process all new data since the last run and return `table`, or keep running if `trigger_interval` is set.

    Each micro-batch is cached, so `batch_handler` can read it repeatedly without recomputing it. An
    interrupted batch is replayed. The checkpoint is stored alongside the tables, so resetting the
    warehouse restarts the stream from the beginning.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.info("%s: applying batch %d", table, batch_id)
        with cached(batch_df) as cached_df:
            batch_handler(cached_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(warehouse.build / "streams" / table))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.exists(table):
        batch_handler(warehouse.spark.createDataFrame([], stream_df.schema))
    return warehouse.read(table)
