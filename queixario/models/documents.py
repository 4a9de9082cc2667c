"""Fallback extraction of the document service's fields from PDFs that have no reply from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    explode,
    flatten,
    isnull,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    sqrt,
    struct,
    transform,
    trim,
)

from queixario.functions.text import STOP_WORDS, file_name, is_not_blank, words
from queixario.models.text_classifier import with_predicted_label
from queixario.plans.bronze.documents import PDF, parse_extracted_fields
from queixario.sources.pdf import extract_pdf_text
from queixario.storage.scratch import materialised
from queixario.workspace import Workspace

# Patterns for Portuguese sentences about methodology and changes, and for dates, file names and frequencies.
_METHOD_PATTERN = r"(?iU)\b(?:metodologi|método|c[aá]lcul|apura|contagem|contam\b|amostra|critério|revist[oa]s?\b)"
_CHANGE_PATTERN = r"(?iU)\b(?:passam? a|passou a|deixam? de|deixou de|(?:alterad|incluíd|excluíd|renomead)[oa]s?|muda)\b"
_DATE_PATTERN = r"(?iU)\b(?:\d{4}-\d\d-\d\d|(?:\d\d?/){1,2}\d{4}|\d[º°] (?:período|trimestre|semestre) de \d{4})\b"
_FILE_NAME_PATTERN = r"(?iU)(?<![\w+-])[\w+-]++\.(?:csv|xlsx?|json|txt|zip)\b"
_FREQUENCY_PATTERN = r"(?i)\b(?:mensal|bimestral|trimestral|semestral|anual)"

_SENTENCE_BREAK_PATTERN = r"(?<=[.!?]) "


def with_extracted_fields(documents: DataFrame) -> DataFrame:
    """Extract the methodology, changes and downloadable files from each document's `sentences`."""

    def filter_sentences(pattern: str) -> Column:
        return F.filter("sentences", lambda sentence: sentence.rlike(pattern))

    def parse_change(sentence: Column) -> Column:
        return struct(
            regexp_substr(sentence, lit(_DATE_PATTERN)).alias("data"),
            sentence.alias("descricao"),
        )

    def parse_files(sentence: Column) -> Column:
        frequency = lower(regexp_substr(sentence, lit(_FREQUENCY_PATTERN))).alias(
            "periodicidade"
        )
        names = regexp_extract_all(sentence, lit(_FILE_NAME_PATTERN), 0)
        return transform(
            names,
            lambda name: struct(
                name.alias("nome"), sentence.alias("descricao"), frequency
            ),
        )

    return documents.withColumns(
        {
            "metodologia": nullif(
                array_join(filter_sentences(_METHOD_PATTERN), " "), lit("")
            ),
            "alteracoes": transform(filter_sentences(_CHANGE_PATTERN), parse_change),
            "arquivos_descritos": flatten(transform("sentences", parse_files)),
        }
    )


def extract_summaries(documents: DataFrame) -> DataFrame:
    """Return each document's summary (`resumo`): the sentence with the highest term overlap with its other sentences."""
    sentences = documents.select(
        "path", posexplode("sentences").alias("place", "resumo")
    )
    term = explode(array_except(words("resumo"), lit(STOP_WORDS))).alias("term")
    terms = sentences.select("path", "place", term)
    top_sentences = (
        terms.join(terms.groupBy("path", "term").count(), ["path", "term"])
        .groupBy("path", "place")
        .agg((F.sum(col("count") - 1) / sqrt(count("*"))).alias("echo"))
        .groupBy("path")
        .agg(min_by("place", struct(-col("echo"), "place")).alias("place"))
    )
    return sentences.join(top_sentences, ["path", "place"]).drop("place")


def analyse_pdfs_without_replies(pdfs: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one row per PDF without a reply. The document type classifier is trained on the PDFs that have one."""
    labels = parse_extracted_fields(replies).select(
        "path", "tipo_documento", lit(True).alias("answered")
    )
    text = trim(regexp_replace(extract_pdf_text("content"), r"\s+", " ")).alias("text")
    documents = materialised(pdfs.select("path", text).join(labels, "path", "left"))

    pending_df = documents.filter(isnull("answered")).select("path", "text")
    readable_df = pending_df.filter(is_not_blank("text")).withColumn(
        "sentences", split("text", _SENTENCE_BREAK_PATTERN)
    )
    examples = documents.filter(is_not_blank("text") & is_not_blank("tipo_documento"))
    extracted_df = with_extracted_fields(
        with_predicted_label(readable_df, examples, "text", "tipo_documento")
    )
    return (
        extracted_df.join(extract_summaries(readable_df), "path", "left")
        .unionByName(pending_df.filter(~is_not_blank("text")), allowMissingColumns=True)
        .select(
            "path",
            file_name("path").alias("file_name"),
            is_not_blank("text").alias("parse_ok"),
            "tipo_documento",
            "resumo",
            "metodologia",
            "alteracoes",
            "arquivos_descritos",
        )
    )


def pdf_content_extraction(
    spark: SparkSession, data_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """Extract the type, summary, methodology, changes and described files from PDFs that have no reply yet.

    All returned text is quoted from the document; only the type is predicted.
    """
    workspace = Workspace(spark, data_dir, drop_folder=drop_folder)
    return analyse_pdfs_without_replies(
        workspace.file_contents(PDF), workspace.landed("document_replies")
    )
