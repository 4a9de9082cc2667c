"""Ingestion of drop folder PDFs and the fields extracted from them by an external document service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    octet_length,
    to_json,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
)

from queixario.functions.json_text import (
    is_explicit_null,
    members,
    verbatim_json,
    whole_json,
)
from queixario.functions.text import file_name, is_not_blank
from queixario.operators.columns import (
    explode_evenly,
    with_computed_column,
    with_struct_fields,
)
from queixario.sources.landing import read_table
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

DOCUMENTATION = "bronze_documentation"
NESTED_LISTS = ("alteracoes", "arquivos_descritos")
PDF = ".pdf"

_EXTRACTED_SCHEMA = (
    "tipo_documento string, resumo string, metodologia string, "
    "alteracoes array<string>, arquivos_descritos array<string>"
)
_CHANGE_SCHEMA = "data string, descricao string"
_DESCRIBED_FILE_SCHEMA = "nome string, descricao string, periodicidade string"


def parse_extracted_fields(responses: DataFrame) -> DataFrame:
    """Parse the `extracted` JSON into top-level columns. Array elements remain JSON strings."""
    return with_struct_fields(
        responses, members(verbatim_json("extracted"), _EXTRACTED_SCHEMA)
    ).drop("extracted")


def build_documentation(pdfs: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join PDFs (path, tamanho) to their responses. `parse_ok` requires an explicitly null error status."""
    parsed = with_computed_column(
        parse_extracted_fields(responses), "_parsed", whole_json("parsed")
    )
    # VARIANT preserves string quotes but cannot hold an object with duplicate keys, hence the fallback.
    metadata = coalesce(
        to_json(try_variant_get(try_parse_json("_parsed"), "$.metadata", "variant")),
        members("_parsed", "metadata string")["metadata"],
    )
    extracted_fields = parsed.select(
        "path",
        "tipo_documento",
        "resumo",
        "metodologia",
        array_size("alteracoes").alias("qtd_alteracoes"),
        array_size("arquivos_descritos").alias("qtd_arquivos_descritos"),
        is_explicit_null("_parsed", "error_status").alias("parse_ok"),
        metadata.alias("metadata"),
        transform("alteracoes", lambda entry: members(entry, _CHANGE_SCHEMA)).alias(
            "alteracoes"
        ),
        transform(
            "arquivos_descritos", lambda entry: members(entry, _DESCRIBED_FILE_SCHEMA)
        ).alias("arquivos_descritos"),
    )
    return pdfs.select("path", file_name("path").alias("file_name"), "tamanho").join(
        extracted_fields, "path", "left"
    )


def select_summaries(documents: DataFrame) -> DataFrame:
    return documents.filter(isnotnull("resumo")).select(
        "file_name", "path", "tipo_documento", "resumo"
    )


def extract_changes(responses: DataFrame) -> DataFrame:
    parsed = parse_extracted_fields(
        responses.withColumn("size", octet_length("extracted"))
    )
    parsed = parsed.select("path", "tipo_documento", "alteracoes", "size")
    changes = with_struct_fields(
        explode_evenly(parsed, "alteracoes", "posicao", "size"),
        members("alteracoes", _CHANGE_SCHEMA),
    )
    return changes.select(
        "path",
        "posicao",
        "tipo_documento",
        col("data").alias("data_alteracao"),
        "descricao",
    )


def extract_described_files(responses: DataFrame) -> DataFrame:
    entries = parse_extracted_fields(responses).select(
        "path", explode("arquivos_descritos").alias("entry")
    )
    return (
        with_struct_fields(entries, members("entry", _DESCRIBED_FILE_SCHEMA))
        .filter(is_not_blank("nome"))
        .groupBy(
            trim("nome").alias("nome"), trim("periodicidade").alias("periodicidade")
        )
        .agg(
            count("*").alias("mencoes"),
            count_distinct("path").alias("documentos"),
            F.min("path").alias("primeiro_documento"),
        )
    )


def bronze_documentation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Load every PDF in the drop folder with its extracted fields, so the documentation can be queried.

    The stored table also includes the nested arrays of changes and described files.
    """
    workspace = Workspace(spark, data_dir, warehouse, drop_folder)
    documents = build_documentation(
        workspace.file_sizes(PDF), workspace.landed("document_replies")
    )
    stored = workspace.warehouse.replace(DOCUMENTATION, documents)
    workspace.warehouse.report(
        "document_summaries", select_summaries(stored).orderBy("file_name", "path")
    )
    return stored.drop(*NESTED_LISTS)


def document_summaries(
    spark: SparkSession, data_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """List the PDFs that have a summary, as an overview of the documentation."""
    workspace = Workspace(spark, data_dir, drop_folder=drop_folder)
    responses = workspace.landed("document_replies")
    return select_summaries(build_documentation(workspace.file_sizes(PDF), responses))


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per announced catalog change, with its position in the document."""
    return extract_changes(read_table(spark, data_dir, "document_replies"))


def document_described_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of downloadable files for looking up where each is documented."""
    return extract_described_files(read_table(spark, data_dir, "document_replies"))
