"""Tests for incremental table updates: preservation of unaffected data, idempotency and retries."""

import pytest

from queixario.plans.incremental import complaints as incremental
from queixario.plans.silver.tables import BANK_COMPLAINTS
from queixario.plans.star import facts
from tests.support import (
    assert_same_rows,
    to_multiset,
    make_complaint,
    day,
    make_site_file,
)

HEADER = "Ano;Trimestre;Instituição financeira;Quantidade total de reclamações\n"


def get_table_files(warehouse, table):
    return set(warehouse.read(table).inputFiles())


def make_bank_response(csv_rows, fetched):
    request = {
        "endpoint": "bank_csv",
        "ano": 2021,
        "periodicidade": "TRIMESTRAL",
        "periodo": 1,
        "status": 200,
    }
    return request | {
        "response_id": 1,
        "body": (HEADER + csv_rows).encode("latin-1"),
        "fetched_at": day(fetched),
    }


def test_upsert_replaces_only_strictly_older_rows_and_is_idempotent(
    spark, landing, warehouse
):
    landing.add(
        "bank_complaints",
        [
            make_complaint(1, "older", 5),
            make_complaint(2, "tied", 5, 1),
            make_complaint(3, "newer", 5, 2),
        ],
    )
    landing.add(
        "api_responses",
        [
            make_bank_response(
                "2021;1;older;\n2021;1;tied;9\n2021;1;newer;9\n2021;2;;9", fetched=1
            )
        ],
    )

    merged_df = incremental.upsert_silver_complaints(spark, landing.path, warehouse)
    assert_same_rows(
        merged_df.select("instituicao_financeira", "qtd_total_reclamacoes", "acao"),
        [
            ("older", None, "atualizado"),
            ("tied", 5, "mantido"),
            ("newer", 5, "mantido"),
            (None, 9, "inserido"),
        ],
    )
    files = get_table_files(warehouse, "silver_bank_complaints")
    rerun_df = incremental.upsert_silver_complaints(spark, landing.path, warehouse)
    assert {row.acao for row in rerun_df.collect()} == {"mantido"}
    assert get_table_files(warehouse, "silver_bank_complaints") == files


def test_refresh_retry_rewrites_only_affected_partition(
    spark, landing, warehouse, monkeypatch
):
    landing.add(
        "bank_complaints",
        [make_complaint(1, "A", 5), make_complaint(2, "A", 5, quarter=2)],
    )
    incremental.refresh_complaint_ranking(spark, landing.path, warehouse)
    files_before = get_table_files(warehouse, "gold_complaint_ranking")
    landing.add(
        "site_files",
        [make_site_file("/drop/2021/a.csv", f"{HEADER}2021;1;A;9\n2021;2;B;7")],
    )

    rank_fn = incremental.ranked_by_volume
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            incremental,
            "ranked_by_volume",
            lambda df: rank_fn(df).filter("raise_error('stopped') IS NULL"),
        )
        incremental.refresh_complaint_ranking(spark, landing.path, warehouse)
    assert get_table_files(warehouse, "gold_complaint_ranking") == files_before

    ranking_df = incremental.refresh_complaint_ranking(spark, landing.path, warehouse)
    expected = [
        (2021, 1, "A", 5, 1, 1, False),
        (2021, 2, "A", 5, 2, 1, True),
        (2021, 2, "B", 7, 1, None, True),
    ]
    assert_same_rows(ranking_df, expected)
    (unchanged_file,) = files_before & get_table_files(
        warehouse, "gold_complaint_ranking"
    )
    assert "ano=2021/trimestre=1" in unchanged_file


def test_surrogate_keys_are_stable_across_inserts_and_warehouses(
    spark, landing, warehouse
):
    landing.add(
        "bank_complaints",
        [
            make_complaint(1, "B", 1),
            make_complaint(2, None, 1),
            make_complaint(3, "", 1),
        ],
    )
    initial_rows = to_multiset(
        facts.star_dim_institution(spark, landing.path, warehouse)
    )
    landing.add("bank_complaints", [make_complaint(4, "A", 1)])
    updated_rows = to_multiset(
        facts.star_dim_institution(spark, landing.path, warehouse)
    )
    assert (
        initial_rows
        < updated_rows
        == to_multiset(facts.star_dim_institution(spark, landing.path))
    )


def test_fact_tables_share_dimensions_and_store_only_keys_and_measures(
    spark, awkward_dir, warehouse
):
    service_df = facts.star_fact_service(spark, awkward_dir, warehouse)
    irregularities_df = facts.star_fact_irregularities(spark, awkward_dir, warehouse)
    for df, key, attributes in [
        (service_df, "id_tempo", ["ano", "trimestre"]),
        (service_df, "id_instituicao", ["nome_instituicao", "tipo_instituicao"]),
        (service_df, "id_risco", ["classificacao_risco"]),
        (irregularities_df, "id_irregularidade", ["descricao_irregularidade"]),
    ]:
        members = set(to_multiset(df.select(key, *attributes)))
        surrogate_keys = {member[0] for member in members}
        natural_keys = {member[1:] for member in members}
        assert len(surrogate_keys - {None}) == len(natural_keys) == len(members)

    stored_df = warehouse.read("gold_fact_irregularities")
    assert stored_df.columns == [
        "id_tempo",
        "id_instituicao",
        "id_irregularidade",
        "qtd_ocorrencias",
    ]
    assert (
        warehouse.read("gold_fact_service")
        .join(warehouse.read("gold_dim_time"), "id_tempo", "left_anti")
        .isEmpty()
    )
