"""Parse landed API responses: lists of available periods, and the rows in CSV and JSON bodies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, length, lit, try_validate_utf8, when

from queixario.functions.json_text import entries, members, verbatim_json
from queixario.operators.columns import (
    explode_evenly,
    with_computed_column,
    with_struct_fields,
)
from queixario.operators.joins import join_lookup
from queixario.sources import delimited, landing
from queixario.sources.lineage import LOADED_AT, RECORD_NUMBER, RESPONSE_ID
from queixario.storage.scratch import checkpoint_rows

# The quarters and institution type requested by the bank extraction.
YEARS = range(2017, 2027)
QUARTERS = range(1, 5)
BANK_KIND = "Bancos e financeiras"
CONSORTIUM_KIND = "Consorcios"

_REQUEST_PERIOD_COLUMNS = ["ano", "periodicidade", "periodo"]
# Maps each request period column to the metadata column that stores it on raw rows.
REQUEST_METADATA_COLUMNS = {
    name: f"{name}_extracao" for name in _REQUEST_PERIOD_COLUMNS
}


def ombudsman_periods(responses_df: DataFrame) -> DataFrame:
    """Extract the periods (ano, periodicidade, periodo) from the ombudsman period lists, keeping duplicates."""
    arrays_df = _extract_json_array(
        _filter_successful_responses(responses_df, "ombudsman_periods"), "value"
    )
    periods_df = _explode_json_array(
        arrays_df, "value", "Ano int, Periodo int, TipoPeriodo string"
    )
    renamed_df = periods_df.withColumnsRenamed(
        {"Ano": "ano", "Periodo": "periodo", "TipoPeriodo": "periodicidade"}
    )
    return renamed_df.dropna(subset=_REQUEST_PERIOD_COLUMNS)


def extract_consortium_periods(responses_df: DataFrame) -> DataFrame:
    """Extract the periods with consortium data from the nested period catalogs, keeping duplicates."""
    years_df = _extract_json_array(
        _filter_successful_responses(responses_df, "period_catalog"), "anos"
    )
    years_df = _explode_json_array(
        years_df, "anos", "ano int, periodicidades array<string>"
    )
    frequencies_df = _explode_json_array(
        years_df, "periodicidades", "periodicidade string, periodos array<string>"
    )
    periods_df = _explode_json_array(
        frequencies_df, "periodos", "periodo int, tipos array<string>"
    )
    institution_types_df = _explode_json_array(periods_df, "tipos", "tipo string")
    return (
        institution_types_df.filter(col("tipo") == CONSORTIUM_KIND)
        .drop("tipo")
        .dropna(subset=_REQUEST_PERIOD_COLUMNS)
    )


def filter_bank_responses(
    responses_df: DataFrame, years: Sequence[int], quarters: Sequence[int]
) -> DataFrame:
    is_requested_period = col("ano").isin(*years) & col("periodo").isin(*quarters)
    return responses_df.filter((col("endpoint") == "bank_csv") & is_requested_period)


def parse_bank_responses(
    responses_df: DataFrame,
    years: Sequence[int] = YEARS,
    quarters: Sequence[int] = QUARTERS,
) -> DataFrame:
    """Parse the bank responses for the given quarters as CSV. Failed responses have no records."""
    bank_responses_df = filter_bank_responses(responses_df, years, quarters)
    return _parse_csv_bodies(
        bank_responses_df.withColumn("body", when(col("status") == 200, col("body")))
    )


def extract_bank_rows(
    parsed_df: DataFrame, keep_extra_columns: bool = False
) -> DataFrame:
    """Extract the raw bank complaints from the output of `parse_bank_responses`."""
    metadata_columns = [
        *_build_request_metadata(),
        lit(BANK_KIND).alias("tipo_instituicao"),
        *_build_load_metadata(),
    ]
    return delimited.explode_records(
        parsed_df, landing.BANK_COMPLAINT_COLUMNS, metadata_columns, keep_extra_columns
    )


def extract_consortium_rows(
    responses_df: DataFrame, keep_extra_columns: bool = False
) -> DataFrame:
    """Extract the raw consortium complaints for the periods listed in any period catalog."""
    parsed_df = _parse_csv_bodies(
        _filter_available_periods(
            _filter_successful_responses(responses_df, "consortium_csv"),
            extract_consortium_periods(responses_df),
        )
    )
    metadata_columns = [*_build_request_metadata(), *_build_load_metadata()]
    return delimited.explode_records(
        parsed_df,
        landing.CONSORTIUM_COMPLAINT_COLUMNS,
        metadata_columns,
        keep_extra_columns,
    )


def extract_ombudsman_rows(responses_df: DataFrame) -> DataFrame:
    """Extract the raw ombudsman reports for the periods that appear in any period list."""
    reports_df = _filter_available_periods(
        _filter_successful_responses(responses_df, "ombudsman_report"),
        ombudsman_periods(responses_df),
    )
    arrays_df = _extract_json_array(
        reports_df,
        "value",
        [
            *_build_request_metadata(),
            *_build_load_metadata(),
            length("body").alias("size"),
        ],
    )
    objects_df = explode_evenly(arrays_df, "value", RECORD_NUMBER, "size").filter(
        col("value").startswith("{")
    )
    schema = ", ".join(
        f"{json_key} {data_type}" for json_key, _, data_type in landing.OMBUDSMAN_FIELDS
    )
    columns = (
        col(json_key).alias(column) for json_key, column, _ in landing.OMBUDSMAN_FIELDS
    )
    return with_struct_fields(objects_df, members("value", schema)).select(
        *columns, *objects_df.drop("value").columns
    )


def _filter_successful_responses(responses_df: DataFrame, endpoint: str) -> DataFrame:
    return responses_df.filter((col("endpoint") == endpoint) & (col("status") == 200))


def _filter_available_periods(
    responses_df: DataFrame, periods_df: DataFrame
) -> DataFrame:
    distinct_periods_df = checkpoint_rows(
        periods_df.select(*_REQUEST_PERIOD_COLUMNS).distinct()
    )
    return join_lookup(
        responses_df, distinct_periods_df, _REQUEST_PERIOD_COLUMNS, "left_semi"
    )


def _parse_csv_bodies(responses_df: DataFrame) -> DataFrame:
    return delimited.with_records(delimited.with_header(responses_df, "body"))


def _extract_json_array(
    responses_df: DataFrame,
    json_key: str,
    passthrough_columns: Sequence[Column | str] = ("response_id", "fetched_at"),
) -> DataFrame:
    json_df = with_computed_column(
        responses_df, "_json", try_validate_utf8(col("body").cast("string"))
    )
    return with_computed_column(
        json_df, json_key, entries(verbatim_json("_json"), json_key)
    ).select(*passthrough_columns, json_key)


def _explode_json_array(df: DataFrame, array_column: str, schema: str) -> DataFrame:
    """Explode `array_column` into one row per JSON element, replacing it with the fields in `schema`."""
    return with_struct_fields(
        df.withColumn(array_column, explode(array_column)),
        members(array_column, schema),
    ).drop(array_column)


def _build_request_metadata() -> list[Column]:
    return [
        col(name).alias(metadata_name)
        for name, metadata_name in REQUEST_METADATA_COLUMNS.items()
    ]


def _build_load_metadata() -> list[Column]:
    return [col("fetched_at").alias(LOADED_AT), col("response_id").alias(RESPONSE_ID)]
