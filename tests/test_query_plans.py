"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, sequence, spark_partition_id

from queixario import settings
from queixario.jobs import JOBS
from queixario.operators.columns import ITEMS_PER_BLOCK, LARGE_ROW_BYTES, explode_evenly
from queixario.operators.joins import join_lookup
from queixario.operators.ranking import Ranking, with_ranks


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def uncoalesced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_report_prunes_columns_and_deduplicates_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(JOBS["top_complaint_institutions"](spark, small_dir))
    assert set(re.findall(r"quantidade_\w+", plan)) == {
        "quantidade_total_de_reclamacoes",
        "quantidade_total_de_reclamacoes_respondidas",
    }
    assert "row_number(), 1, Partial" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(("text_length", "broadcast"), [(10, True), (10_000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, plan_of, text_length, broadcast
):
    session = spark.newSession()
    session.conf.set(settings.MAX_BROADCAST_BYTES.key, "5000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = session.range(10).withColumn("text", repeat(lit("x"), text_length))
    assert (
        "BroadcastExchange"
        in plan_of(join_lookup(session.range(100), lookup_df, ["id"]))
    ) == broadcast


def test_ranking_with_many_slices_is_planned_quickly(spark, plan_of):
    session = spark.newSession()
    session.conf.set(settings.MIN_SLICE_ROWS.key, "1")
    session.conf.set(settings.SHUFFLE_PARTITIONS.key, "20000")
    df = session.range(40_000).withColumns(
        {"period": col("id") % 2, "name": F.hex("id")}
    )
    ranked_df = with_ranks(df, Ranking("rank", ["period"], "id", "name"), before="id")
    start = time.monotonic()
    assert "_cuts" in plan_of(ranked_df)
    assert time.monotonic() - start < 30


def test_explode_distributes_large_row_across_partitions(uncoalesced):
    df = uncoalesced.range(1).withColumn(
        "items", sequence(col("id"), lit(200 * ITEMS_PER_BLOCK))
    )
    exploded_df = explode_evenly(
        df.withColumn("size", lit(2 * LARGE_ROW_BYTES)), "items", "number", "size"
    )
    assert largest_task_share(exploded_df) < 0.25


def test_explode_keeps_small_rows_in_original_partition(uncoalesced):
    df = uncoalesced.range(100, numPartitions=3).selectExpr(
        "id", "id AS size", "array(spark_partition_id()) AS home"
    )
    exploded_df = explode_evenly(df, "home", "number", "size").withColumn(
        "task", spark_partition_id()
    )
    assert [row.task - row.home for row in exploded_df.collect()] == [0] * 100


def test_large_lookup_is_shuffled_once_without_replication(strained, plan_of):
    plan = plan_of(join_lookup(strained.range(100), strained.range(10), ["id"]))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
