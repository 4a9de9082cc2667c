"""Test that streams converge to the batch result regardless of input batching, ordering and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from queixario.jobs import JOBS
from queixario.settings import BYTES_PER_BATCH
from queixario.streaming.complaints import stream_risk_watchlist
from tests.support import assert_same_rows, make_complaint, day


def list_commits(warehouse):
    return sorted(
        Path(urlparse(str(warehouse.build)).path).glob("streams/*/commits/[0-9]")
    )


def delete_last_commit(warehouse):
    """Simulate a crash between applying a micro-batch and committing it to the checkpoint."""
    commit = list_commits(warehouse)[-1]
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
    commit.unlink()


def test_late_arriving_stale_record_does_not_restore_watchlist_entry(
    spark, landing, warehouse
):
    report = {
        "ano": 2021,
        "periodo": 1,
        "tipo_periodo": "T",
        "instituicao_financeira": "A",
        "nota_final": "1,5",
    }
    landing.add("ombudsman_reports", [report | {"row_id": 1, "data_carga": day(0)}])

    def ingest_and_get_risk_classes(row):
        landing.add("bank_complaints", [row])
        return [
            entry.classificacao_risco
            for entry in stream_risk_watchlist(spark, landing.path, warehouse).collect()
        ]

    assert ingest_and_get_risk_classes(make_complaint(1, "A", 2000, loaded=5)) == [
        "CRÍTICO"
    ]
    assert ingest_and_get_risk_classes(make_complaint(2, "A", 600, loaded=6)) == [
        "ALTO"
    ]
    assert ingest_and_get_risk_classes(make_complaint(3, "A", None, loaded=7)) == []
    assert ingest_and_get_risk_classes(make_complaint(4, "A", 9000, loaded=1)) == []


def test_running_stream_ingests_new_files(spark, landing, warehouse):
    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while len(list_commits(warehouse)) < count:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            JOBS["stream_silver_complaints"], spark, landing.path, warehouse, "1 second"
        )
        try:
            wait_for_batches(1)
            for batch_id in range(1, 5):
                landing.add(
                    "bank_complaints",
                    [make_complaint(batch_id, "A", volume=batch_id, loaded=batch_id)],
                )
                wait_for_batches(batch_id + 1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [row.qtd_total_reclamacoes for row in stream_future.result().collect()] == [
        4
    ]


def test_stream_on_empty_directory_returns_empty_table(spark, tmp_path, warehouse):
    (tmp_path / "bank_complaints.parquet").mkdir()
    assert JOBS["stream_silver_complaints"](spark, str(tmp_path), warehouse).isEmpty()


def test_stream_breaks_ties_by_lowest_row_id_after_batch_overwrite(
    spark, landing, warehouse
):
    landing.add("bank_complaints", [make_complaint(1, "A", 5)])
    JOBS["stream_silver_complaints"](spark, landing.path, warehouse)
    JOBS["silver_bank_complaints"](spark, landing.path, warehouse)
    landing.add(
        "bank_complaints", [make_complaint(2, "A", 9), make_complaint(3, "B", 7)]
    )
    result_df = JOBS["stream_silver_complaints"](spark, landing.path, warehouse)
    assert_same_rows(
        result_df.select("instituicao_financeira", "qtd_total_reclamacoes"),
        [("A", 5), ("B", 7)],
    )
