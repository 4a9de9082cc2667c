"""Lineage columns that record the load time and source of each raw row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

LOADED_AT = "data_carga"
ROW_ID = "row_id"
RESPONSE_ID = "_response_id"
SOURCE_PATH = "_path"
RECORD_NUMBER = "_record"

# Break ties on load time by lowest row or response ID, then greatest path, then lowest record
# number. This keeps deduplication deterministic regardless of partitioning and task retries.
_TIEBREAK_ORDER = {
    ROW_ID: asc_nulls_last,
    RESPONSE_ID: asc_nulls_last,
    SOURCE_PATH: desc_nulls_last,
    RECORD_NUMBER: asc_nulls_last,
}


def get_lineage_columns(df: DataFrame) -> list[str]:
    return [name for name in _TIEBREAK_ORDER if name in df.columns]


def drop_lineage_columns(df: DataFrame) -> DataFrame:
    return df.drop(*_TIEBREAK_ORDER)


def latest_first_order(df: DataFrame) -> list[Column]:
    return [
        desc(LOADED_AT),
        *(_TIEBREAK_ORDER[name](name) for name in get_lineage_columns(df)),
    ]
