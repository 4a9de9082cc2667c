"""Tests for approximate and model-based jobs, validated against exact counts and held-out labels."""

import bisect
import zlib
from collections import Counter, defaultdict
from statistics import linear_regression, mean

import pytest
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    format_string,
    lit,
    log10,
    sequence,
    when,
    xxhash64,
)

from queixario.jobs import JOBS
from queixario.models import themes, topics
from queixario.plans.dashboards.complaints import compute_index_quantiles
from queixario.plans.dashboards.irregularities import estimate_distinct_institutions
from queixario.sources.landing import SCHEMAS, read_table
from queixario.sources.pdf import extract_text
from tests.support import assert_same_rows, to_multiset, make_complaint, day, read_rows


def test_approx_distinct_count_is_within_tolerance_and_ignores_duplicates(spark):
    cardinalities = [0, 1, 40, 700, 9_000, 25_000, 120_000]
    input_df = (
        spark.createDataFrame(zip(cardinalities), "ano int")
        .withColumn("firm", explode(sequence(lit(0), "ano")))
        .withColumn(
            "instituicao_financeira",
            when(col("firm") > 0, format_string("B %d", "firm")).otherwise(""),
        )
        .withColumn("irregularidade", explode(array(lit("Falha"), lit(""))))
    )
    baseline, with_duplicates = (
        estimate_distinct_institutions(df).orderBy("ano").collect()
        for df in (input_df, input_df.union(input_df).repartition(5))
    )
    assert [row.linhas for row in baseline] == [
        cardinality + 1 for cardinality in cardinalities
    ]
    assert [row.qtd_instituicoes_aprox for row in baseline] == pytest.approx(
        cardinalities, rel=0.05
    )
    assert [row.qtd_instituicoes_aprox for row in with_duplicates] == [
        row.qtd_instituicoes_aprox for row in baseline
    ]


def test_quantile_rank_error_is_within_tolerance(spark):
    index_col = (xxhash64("id") % 100_000 / 100).cast("decimal(10,2)").alias("indice")
    input_df = spark.range(50_000).select(
        lit(None).alias("ano"), ceil(log10("id")).alias("trimestre"), index_col
    )
    groups = defaultdict(list)
    for row in input_df.orderBy("indice").collect():
        groups[row.trimestre].append(row.indice)
    for row in compute_index_quantiles(input_df).collect():
        values = groups.pop(row.trimestre)
        assert row.qtd_indices == len(values)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            ranks = range(
                bisect.bisect_left(values, estimate) + 1,
                bisect.bisect_right(values, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )
    assert not groups


def test_trend_matches_least_squares_fit_with_missing_quarters(spark, landing):
    volumes = {(2020, 1): 10, (2020, 3): 25, (2020, 4): 19, (2021, 4): 70}
    rows = [
        make_complaint(0, "A", volume, year=year, quarter=quarter)
        for (year, quarter), volume in volumes.items()
    ]
    rows.append(make_complaint(0, "B", 1))
    landing.add(
        "bank_complaints", [row | {"row_id": row_id} for row_id, row in enumerate(rows)]
    )
    slope, intercept = linear_regression(
        [4 * year + quarter for year, quarter in volumes], list(volumes.values())
    )
    (trend,) = JOBS["complaint_trend_forecast"](spark, landing.path).collect()
    assert tuple(trend) == pytest.approx(
        ("A", 4, slope, 2022, 1, intercept + slope * (4 * 2022 + 1))
    )


@pytest.mark.parametrize(("training_year", "estimate"), [(2020, 4.0), (2022, None)])
def test_grade_estimate_with_zero_or_one_training_row(
    spark, landing, training_year, estimate
):
    report = {
        "ano": training_year,
        "periodo": 1,
        "tipo_periodo": "T",
        "instituicao_financeira": "A",
        "nota_final": "4",
    }
    landing.add("ombudsman_reports", [report | {"row_id": 1, "data_carga": day(0)}])
    landing.add(
        "bank_complaints",
        [
            make_complaint(1, "A", 5, year=2020),
            make_complaint(2, None, None, year=2025),
        ],
    )
    assert (
        JOBS["ombudsman_grade_estimate"](spark, landing.path).first().nota_estimada
        == estimate
    )


def test_theme_classifier_is_accurate_on_held_out_labels_without_leakage(
    spark, small_dir, warehouse
):
    predictions_df = JOBS["macro_category_classifier"](spark, small_dir, warehouse)
    theme_by_wording = {
        row.irregularidade: row.macro_categoria for row in predictions_df.collect()
    }
    held_out_matches = [
        theme_by_wording[wording] == row["macro_categoria"]
        for row in read_rows(small_dir, "irregularity_labels")
        if row["conjunto"] == "teste" and row["macro_categoria"]
        if (wording := row["irregularidade"].strip(" ")) in theme_by_wording
    ]
    assert mean(held_out_matches) > 0.8
    assert warehouse.read("report_theme_accuracy").first().acuracia == pytest.approx(
        mean(held_out_matches)
    )
    assert len(
        {(wording.upper(), theme) for wording, theme in theme_by_wording.items()}
    ) == len(set(map(str.upper, theme_by_wording)))

    labels_df = read_table(spark, small_dir, "irregularity_labels")
    corrupted_label = when(
        col("conjunto") == "treino", col("macro_categoria")
    ).otherwise("Errada")
    raw_df = read_table(spark, small_dir, "bank_irregularities")
    rerun_df = themes.predict_themes(
        raw_df, labels_df.withColumn("macro_categoria", corrupted_label).repartition(3)
    )
    assert_same_rows(rerun_df, predictions_df)


@pytest.mark.parametrize(("subset", "theme"), [("treino", "Única"), ("teste", None)])
def test_theme_classifier_with_zero_or_one_training_label(spark, subset, theme):
    raw_df = spark.createDataFrame([("Falha nova",), ("123",)], "irregularidade string")
    labels_df = spark.createDataFrame(
        [("1", "Única", subset)], SCHEMAS["irregularity_labels"]
    )
    assert [
        row.macro_categoria
        for row in themes.predict_themes(raw_df, labels_df).collect()
    ] == [theme, theme]


def test_topic_clusters_align_with_analyst_labels(spark, small_dir):
    topics_df = JOBS["irregularity_topic_grouping"](spark, small_dir)
    topic_by_wording = {row.irregularidade: row.tema for row in topics_df.collect()}
    labels_by_topic = defaultdict(Counter)
    for row in read_rows(small_dir, "irregularity_labels"):
        labels_by_topic[topic_by_wording[row["irregularidade"].strip(" ")]][
            row["macro_categoria"]
        ] += 1
    majority_label_count = sum(
        max(labels.values()) for labels in labels_by_topic.values()
    )

    assert set(topic_by_wording.values()) == set(range(1, 9))
    # Eight random clusters would have a purity of just over 20%.
    assert majority_label_count > 0.6 * sum(
        labels.total() for labels in labels_by_topic.values()
    )
    assert to_multiset(
        JOBS["irregularity_topic_grouping"](spark, small_dir)
    ) == to_multiset(topics_df)


def test_topics_with_fewer_wordings_than_clusters(spark):
    wordings_df = spark.createDataFrame(
        [("Falha no cartão",), ("123",)], "irregularidade string"
    )
    assert_same_rows(
        topics.with_topics(wordings_df),
        [("Falha no cartão", 1, "cartao, falha"), ("123", None, None)],
    )


def test_topics_include_short_and_rare_terms(spark):
    short_terms_df = spark.createDataFrame([("Pix no SAC",)], "irregularidade string")
    assert topics.with_topics(short_terms_df).first().termos == "pix, sac"
    rare_terms_df = spark.range(3000).selectExpr(
        "string(id div 2) AS irregularidade", "hex(id) AS term", "1.0D AS weight"
    )
    assert (
        topics.embed_wordings(rare_terms_df).select("vector").distinct().count() == 1500
    )


def make_pdf(*lines, compress=False):
    page = (
        b"BT /F1 9 Tf "
        + b" ".join(b"(" + line.encode("cp1252") + b") '" for line in lines)
        + b" ET"
    )
    return (
        b"%PDF-1.4\n4 0 obj\n<<>>\nstream\n"
        + (zlib.compress(page) if compress else page)
        + b"\nendstream\nendobj"
    )


def test_pdf_text_operators_and_escapes():
    page = rb"(outside) Tj BT [(a\347\343o \(1\) (2)) -20 <21>] TJ T* (x\\y) Tj ET"
    assert (
        extract_text(b"stream\r\n" + page + b"\nendstream stream\nBT (cut) Tj (of")
        == "ação (1) (2)!\nx\\y\ncut"
    )
    assert extract_text(make_pdf("Olá", "mundo", compress=True)) == "Olá\nmundo"


def test_pdf_extraction_converts_gaps_to_spaces_and_ignores_glyph_ids():
    assert (
        extract_text(b"stream\nBT 0 -700 Td [(A)-333(col)-15(una) -250.5 (sai)] TJ ET")
        == "A coluna sai"
    )
    assert extract_text(b"stream\nBT <00240046004F> Tj ET") == ""


def test_extracts_content_from_pdfs_without_document_replies(spark, landing):
    change_note = "Em 03/2024 a coluna antiga deixa de ser publicada."
    file_description = "O arquivo ranking_bancos.csv é trimestral."
    methodology = "O cálculo usa a coluna nova, publicada no arquivo."
    pdfs = {
        "/history.pdf": make_pdf("A coluna antiga deixa de ser publicada."),
        "/guide.pdf": make_pdf("Guia para baixar os dados."),
        "/new.pdf": make_pdf(
            change_note,
            file_description,
            methodology[:9],
            methodology[10:],
            compress=True,
        ),
        "/broken.pdf": b"%PDF-1.4",
    }
    landing.add(
        "site_files",
        [
            {"path": path, "content": pdf, "received_at": day(0)}
            for path, pdf in pdfs.items()
        ],
    )
    doc_types = {"/history.pdf": "histórico", "/guide.pdf": "guia"}
    replies = [
        {"path": path, "extracted": f'{{"tipo_documento": "{doc_type}"}}'}
        for path, doc_type in doc_types.items()
    ]
    landing.add("document_replies", replies)

    broken_row, new_row = (
        JOBS["pdf_content_extraction"](spark, landing.path).orderBy("path").collect()
    )
    assert tuple(broken_row) == (
        "/broken.pdf",
        "broken.pdf",
        False,
        None,
        None,
        None,
        None,
        None,
    )
    assert tuple(new_row)[2:6] == (True, "histórico", methodology, methodology)
    assert new_row.alteracoes == [("03/2024", change_note)]
    assert new_row.arquivos_descritos == [
        ("ranking_bancos.csv", file_description, "trimestral")
    ]
