"""What the operators agree on: words, the key of a row, and how findings return to their rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_count,
    struct,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY = ("doc_id", "tag")

_BYTES_PER_WORD = 6


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def estimate_word_count(docs: DataFrame) -> float:
    """A quick estimate from the length of all texts, good enough for choosing a number of buckets."""
    return (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) / _BYTES_PER_WORD


def doc_key_columns() -> list[Column]:
    """A row's KEY, never null: its id, and a tag that tells apart different texts under one id or none."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(0)).alias("doc_id"),
        F.hash(doc_id.isNull(), "text").alias("tag"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*doc_key_columns(), col("text").cast("string"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_derived_columns(
    rows: DataFrame, value: Column, columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Compute the value once, and add or replace the columns that are derived from it."""
    name = unique_column_name(rows, "_value")
    return rows.withColumn(name, value).withColumns(dict(columns(col(name)))).drop(name)


def join_doc_results(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Add the row of `findings` with the same KEY as a struct column of that name; null if there is none.

    Findings grow with the corpus, so they are never broadcast.
    """
    findings = findings.select(struct("*").alias(name)).hint("merge")
    # With the key as a column of its own, texts that are not needed afterwards stay out of the shuffle.
    key = unique_column_name(docs, f"{name}_key")
    same_key = [col(key)[field] == col(name)[field] for field in DOC_KEY]
    return (
        docs.withColumn(key, struct(*doc_key_columns()))
        .join(findings, same_key, "left")
        .drop(key)
    )


def is_held_out(folds: int) -> Column:
    """One in `folds` ids, the same on every run and in every engine. A null id is not held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % folds == 0, lit(False)
    )
