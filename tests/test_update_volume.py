"""Tests for the key pre-filter that limits an update's join to stored rows its batch may affect."""

import pytest

from queixario import settings
from queixario.operators.joins import split_by_keys
from tests.support import assert_same_rows


def make_load_df(ids_df, load_time):
    return ids_df.selectExpr(
        "nullif(id, 0) AS id", "2024 AS ano", f"{load_time} AS data_carga"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_split_by_keys_preserves_rows_and_matches_for_any_filter_size(
    spark, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(settings.MAX_BROADCAST_BYTES.key, broadcast_bytes)
    df = make_load_df(session.range(1000), 0)
    keys_df = make_load_df(session.range(50), 1)
    candidates_df, unmatched_df = split_by_keys(df, keys_df, ["id", "ano"])
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert {row.id for row in candidates_df.collect()} >= {None, *range(1, 50)}
