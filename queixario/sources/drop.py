"""Classify and parse the drop folder's manually downloaded files, whose names do not identify their content."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    transform,
    trim,
    when,
)

from queixario import settings
from queixario.functions.classes import first_matching_label
from queixario.functions.text import file_name
from queixario.operators.columns import with_computed_column
from queixario.sources import delimited, folder, landing
from queixario.sources.lineage import LOADED_AT, SOURCE_PATH
from queixario.storage.scratch import materialised

UNKNOWN = "desconhecido"
UNREADABLE = "erro"


class FileType(NamedTuple):
    """A CSV file type: its published columns, and the required and forbidden header fields that identify it."""

    label: str
    columns: Sequence[str]
    has: Sequence[str]
    lacks: Sequence[str] = ()

    def matches(self, header_fields: Column) -> Column:
        matched_fields = array_intersect(lit([*self.has, *self.lacks]), header_fields)
        return matched_fields == lit(list(self.has))


# Header fields that distinguish the file types.
_BANK = "Instituição financeira"
_CONSORTIUM = "Administradora de consórcio"
_IRREGULARITY = "Irregularidade"

CATALOG_FILES = FileType(
    "tabela_irregularidades_bancos",
    landing.IRREGULARITY_CATALOG_COLUMNS,
    has=("Aplicação", _IRREGULARITY),
    lacks=(_BANK, _CONSORTIUM),
)
BANK_IRREGULARITY_FILES = FileType(
    "irregularidades_bancos",
    landing.BANK_IRREGULARITY_COLUMNS,
    has=(_IRREGULARITY, _BANK),
)
CONSORTIUM_IRREGULARITY_FILES = FileType(
    "irregularidades_consorcios",
    landing.CONSORTIUM_IRREGULARITY_COLUMNS,
    has=(_IRREGULARITY, _CONSORTIUM),
)
CONGLOMERATE_FILES = FileType(
    "reclamacoes_conglomerado",
    landing.CONGLOMERATE_COMPLAINT_COLUMNS,
    has=("Conglomerado",),
)
CONSORTIUM_COMPLAINT_FILES = FileType(
    "reclamacoes_consorcios",
    landing.CONSORTIUM_COMPLAINT_COLUMNS,
    has=("Semestre", _CONSORTIUM),
)
BANK_COMPLAINT_FILES = FileType(
    "reclamacoes_bancos", landing.BANK_COMPLAINT_COLUMNS, has=("Trimestre", _BANK)
)

# In order of precedence: the first type that matches a header wins.
FILE_TYPES = (
    CATALOG_FILES,
    BANK_IRREGULARITY_FILES,
    CONSORTIUM_IRREGULARITY_FILES,
    CONGLOMERATE_FILES,
    CONSORTIUM_COMPLAINT_FILES,
    BANK_COMPLAINT_FILES,
)


def classify(files_df: DataFrame) -> DataFrame:
    """Parse each '.csv' file in a table like `site_files` and detect its `tipo_detectado` from the header.

    Also adds `tamanho`, `header`, `records`, `linhas`, `fault` and `layout`. `layout` is the type
    inferred from the header, whether or not the rest of the file is readable.
    """
    parsed_df = _parse_files(files_df.filter(col("path").endswith(".csv")))
    return _with_detected_type(
        parsed_df.withColumns({"tamanho": col("size"), "is_first_piece": lit(True)})
    )


def classify_listing(listing_df: DataFrame) -> DataFrame:
    """Like `classify`, for the output of `folder.list_files`. Files that cannot be opened are marked unreadable.

    A large file yields one row per split; `linhas` on the first split is the whole file's record count.
    Its splits are read twice, because an error in any of them makes the whole file unreadable.
    """
    split_bytes = settings.BYTES_PER_SPLIT.get(listing_df.sparkSession)
    files_df = listing_df.filter(col("path").endswith(".csv"))
    is_large = col("tamanho") > split_bytes
    small_df = _parse_files(
        folder.with_content(folder.as_single_splits(files_df.filter(~is_large)))
    )
    small_df = small_df.withColumn("fault", coalesce("problem", "fault"))

    splits_df = folder.split_files(
        files_df.filter(is_large),
        delimited.HEADER_PATTERN,
        delimited.RECORDS_PATTERN,
        split_bytes,
    )
    large_df = _parse_files(
        folder.with_content(materialised(_with_file_totals(splits_df)))
    )
    is_readable = isnull("file_fault")
    large_df = large_df.withColumns(
        {
            "fault": col("file_fault"),
            "linhas": when(
                is_readable & (col("start") == 0), col("file_records")
            ).otherwise(0),
            "records": when(is_readable, col("records")).otherwise(array()),
            "records_before": col("earlier_records"),
        }
    )
    splits_df = small_df.union(large_df.select(*small_df.columns)).withColumn(
        "is_first_piece", col("start") == 0
    )
    return _with_detected_type(splits_df.drop("head", "start", "end", "problem"))


def deduplicate_files(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter("is_first_piece")


def filter_files_by_type(classified_df: DataFrame, file_type: FileType) -> DataFrame:
    """Return the files whose layout matches the given type. Unreadable files are included but have no records."""
    return classified_df.filter(col("layout") == file_type.label)


def extract_records_by_type(
    classified_df: DataFrame, file_type: FileType, keep_extra_columns: bool = False
) -> DataFrame:
    """Extract the records from all files of the given type, adding the source file and arrival time."""
    metadata_columns = [
        file_name("path").alias("arquivo_origem"),
        col("received_at").alias(LOADED_AT),
        col("path").alias(SOURCE_PATH),
    ]
    return delimited.explode_records(
        filter_files_by_type(classified_df, file_type),
        file_type.columns,
        metadata_columns,
        keep_extra_columns,
    )


def _parse_files(files_df: DataFrame) -> DataFrame:
    files_df = delimited.with_header(files_df, "content")
    header_fields = transform("header", lambda field: trim(field))
    layout = first_matching_label(
        (
            (file_type.matches(header_fields), file_type.label)
            for file_type in FILE_TYPES
        ),
        UNKNOWN,
    )
    return delimited.with_records(with_computed_column(files_df, "layout", layout))


def _with_detected_type(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn(
        "tipo_detectado", when(isnull("fault"), col("layout")).otherwise(UNREADABLE)
    )


def _with_file_totals(splits_df: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("path")
    last_parse_error = max_by("fault", when(isnotnull("fault"), col("start"))).over(
        file_window
    )
    return _parse_files(folder.with_content(splits_df)).select(
        *splits_df.columns,
        coalesce(F.max("problem").over(file_window), last_parse_error).alias(
            "file_fault"
        ),
        F.sum("linhas").over(file_window).alias("file_records"),
        (F.sum("linhas").over(file_window.orderBy("start")) - col("linhas")).alias(
            "earlier_records"
        ),
    )
