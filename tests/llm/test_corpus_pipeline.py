import pytest

import corpus_pipeline
from tests.llm.samples import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
)

PASSAGE = prose("passage", 50)
QUESTION = prose("question", 20)
CLEAN = {doc_id: prose(doc_id, 200) for doc_id in range(100)}
# Synthetic abusive text.
TOXIC = {
    doc_id: f"{prose(doc_id, 200)} You stupid idiot." for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: CLEAN[0],
    201: f"{CLEAN[1]} And more.",
    202: f"{prose(202)}\n{PASSAGE}",
    203: f"{PASSAGE}\n{prose(203)}",
    204: PASSAGE,
    205: f"{prose(205)} {QUESTION}",
}


def with_metadata(docs_df):
    return docs_df.selectExpr(
        "*",
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *(CLEAN | TOXIC | INJECTED_DOCS).items(),
        (2, CLEAN[2]),
        (None, prose("no id")),
        *enumerate(BLANK_TEXTS, 300),
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC]
    with_metadata(make_documents_df(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    mix = corpus_pipeline.run(spark, folder).collect()
    deduplicated_texts = {202: f"{prose(202)}\n", 203: prose(203)}
    expected = (
        CLEAN
        | deduplicated_texts
        | {None: prose("no id")}
        | dict(enumerate(BLANK_TEXTS, 300))
    )
    first_copies = [row for row in mix if row["copy"] == 1]
    assert (
        len(first_copies) == len(expected)
        and {row.doc_id: row.text for row in first_copies} == expected
    )
    assert len(mix) - len(first_copies) == pytest.approx(len(CLEAN) / 2, abs=3)
    assert all(row.n_chars == len(row.text) for row in mix if row.text is not None)
    assert_conflicting_columns_preserved(mix)


def test_stages_preserve_schema_of_empty_table(spark, folder):
    docs_df = with_metadata(make_documents_df(spark, []))
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, folder)
        assert result_df.isEmpty() and result_df.drop("copy").dtypes == docs_df.dtypes
