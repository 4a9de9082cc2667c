"""Test that rows per sort or aggregation task stay bounded, even with few shuffle partitions configured."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from queixario import settings
from queixario.jobs import JOBS
from queixario.operators.dedup import keep_latest
from queixario.operators.ranking import Ranking, with_ranks
from queixario.operators.skew import sort_task_count
from queixario.pipelines.clean_layer import build_missing_tables
from queixario.plans.silver.tables import (
    BANK_COMPLAINTS,
    BANK_IRREGULARITIES,
    OMBUDSMAN,
)
from queixario.storage.scratch import cached
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace
from tests.support import Landing, assert_same_rows, day, run_reference_query

ROWS_PER_SORT = 500
ROWS_PER_GROUPING = 10


@pytest.fixture
def narrow(spark):
    session = spark.newSession()
    session.conf.set(settings.SHUFFLE_PARTITIONS.key, 1)
    session.conf.set(settings.ROWS_PER_SORT.key, ROWS_PER_SORT)
    session.conf.set(settings.MIN_SLICE_ROWS.key, 50)
    return session


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Create a landing directory of synthetic banks with three irregularities each, loaded twice."""
    landing = Landing(tmp_path_factory.mktemp("crowded"))
    rows = (
        {
            "row_id": row_id,
            "ano": "2025",
            "trimestre": "4",
            "instituicao_financeira": f"BANCO {row_id % 2000}",
            "irregularidade": f"Falha {row_id % 3}",
            "quantidade_de_reclamacoes_procedentes": str(row_id % 11),
            "arquivo_origem": "a.csv",
            "data_carga": day(row_id % 7),
        }
        for row_id in range(12_000)
    )
    landing.add("bank_irregularities", rows)
    return landing.path


@pytest.fixture(scope="module")
def finely_cut(spark, awkward_dir, tmp_path_factory):
    """Build a warehouse with the dashboard's silver tables and a per-task row limit that forces many partitions."""
    session = spark.newSession()
    session.conf.set(settings.SHUFFLE_PARTITIONS.key, 1)
    warehouse = Warehouse(session, str(tmp_path_factory.mktemp("clean")))
    build_missing_tables(
        Workspace(session, awkward_dir, warehouse),
        (BANK_COMPLAINTS, OMBUDSMAN, BANK_IRREGULARITIES),
    )
    session.conf.set(settings.ROWS_PER_SORT.key, ROWS_PER_GROUPING)
    return warehouse


def get_max_rows_per_task(stored_df):
    return (
        stored_df.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_sort_task_count_scales_with_rows_and_avoids_buffered_shuffle_when_possible(
    narrow,
):
    multipliers = (0, 1, 199, 800, 8000)
    assert [sort_task_count(narrow, n * ROWS_PER_SORT) for n in multipliers] == [
        1,
        1,
        199,
        200,
        2000,
    ]


@pytest.mark.parametrize("name", ["id % 3000", "NULL"])
def test_large_table_is_repartitioned_before_sorting(narrow, capsys, name):
    df = narrow.range(6000).selectExpr(
        f"int({name}) AS name", "id % 3000 AS item", "id AS data_carga"
    )
    latest_df = keep_latest(df, ["name", "item"], 6000)
    latest_df.explain()
    assert "Sort" not in capsys.readouterr().out.split("Exchange")[-1]
    assert_same_rows(
        latest_df.select("item", "data_carga"),
        [(item, item + 3000) for item in range(3000)],
    )
    assert (
        latest_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < ROWS_PER_SORT
    )


def test_keeps_latest_record_when_duplicates_exceed_task_row_limit(narrow):
    df = narrow.range(6000).selectExpr(
        "if(id < 3, id, NULL) AS name", "id % 10 AS data_carga", "id AS row_id"
    )
    assert_same_rows(
        keep_latest(df, ["name"], 6000), [(0, 0, 0), (1, 1, 1), (2, 2, 2), (None, 9, 9)]
    )


@pytest.mark.parametrize(
    ("count", "firm", "dealt_by"),
    [
        (6000, "nullif(id % 1000, 0)", "firm"),
        (6000, "nullif(id % 1000, 0)", "name"),
        (6000, "if(id % 2 = 0, NULL, id)", "firm"),
        (0, "id", "firm"),
    ],
)
def test_ranking_nulls_and_duplicates_is_exact_and_bounded_for_any_partitioning(
    narrow, count, firm, dealt_by
):
    base_df = narrow.range(count).selectExpr(
        f"{firm} AS firm", "nullif(id % 7, 0) AS metric", "nullif(id, 0) AS name"
    )
    ranking = Ranking("rank", ["firm"], "metric", "name")
    with cached(base_df.union(base_df).repartition(48, dealt_by)) as df:
        ranked_df = with_ranks(df, ranking, before="firm")
        assert_same_rows(
            ranked_df, base_df.union(base_df).select(ranking.row_number(), "*")
        )
        rows_per_task = Counter(
            task for task, _ in ranked_df.select(spark_partition_id(), "rank").collect()
        )
    assert max(rows_per_task.values(), default=0) < 4 * ROWS_PER_SORT


def test_silver_table_is_sorted_in_bounded_partitions(narrow, crowded_dir):
    silver_df = JOBS["silver_bank_irregularities"](narrow, crowded_dir)
    assert get_max_rows_per_task(silver_df) < ROWS_PER_SORT
    assert_same_rows(
        silver_df, run_reference_query(crowded_dir, "silver_bank_irregularities")
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("irregularity_macro_categories", BANK_IRREGULARITIES.name),
        ("top_irregularity_institutions", BANK_IRREGULARITIES.name),
        ("top_complaint_institutions", BANK_COMPLAINTS.name),
        ("gold_complaint_annual_summary", BANK_COMPLAINTS.name),
    ],
)
def test_institutions_are_aggregated_in_bounded_partitions(
    finely_cut, awkward_dir, monkeypatch, capsys, job, table
):
    monkeypatch.setattr(finely_cut, "replace", lambda name, df: df)
    report_df = JOBS[job](finely_cut.spark, awkward_dir, finely_cut)
    report_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\([^()]*instituicao_financeira[^()]*, (\d+)\)",
        capsys.readouterr().out,
    )
    assert (
        min(map(int, partition_counts)) * ROWS_PER_GROUPING
        >= finely_cut.read(table).count()
    )
    assert_same_rows(report_df, run_reference_query(awkward_dir, job))
