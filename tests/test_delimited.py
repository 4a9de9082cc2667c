"""Tests for CSV parsing. The inputs are synthetic, and many are deliberately malformed."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col

from queixario.operators.columns import ITEMS_PER_BLOCK
from queixario.sources import delimited
from queixario.sources.lineage import RECORD_NUMBER
from tests.support import assert_same_rows


def parse_csv_texts(spark, *texts):
    files_df = spark.createDataFrame(
        list(enumerate(text.encode("latin-1") for text in texts)),
        "file int, content binary",
    )
    return delimited.with_records(delimited.with_header(files_df, "content"))


def test_parser_matches_csv_module_on_random_input(spark):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ";", ";", "\n", "\r\n", "x", "é", " ", "\\", "\x85"]
    texts = [
        "a;b;c\n" + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    expected = []
    for file_id, text in enumerate(texts):
        _, *records, last_record = filter(
            None, csv.reader(io.StringIO(f"{text}\nend", newline=""), delimiter=";")
        )
        if last_record == ["end"] and all(len(record) <= 3 for record in records):
            padded = (
                [field or None for field in [*record, "", ""][:3]] for record in records
            )
            expected += [
                (*record, file_id, number) for number, record in enumerate(padded, 1)
            ]
    assert len(expected) > 1000
    assert_same_rows(
        delimited.explode_records(
            parse_csv_texts(spark, *texts), ["a", "b", "c"], [col("file")]
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("text", "fault", "records"),
    [
        ("", delimited.NO_HEADER, 0),
        ("\r\n\n", delimited.NO_HEADER, 0),
        ("a;b\n1;2\n1;2;3\n", delimited.TOO_MANY_FIELDS, 0),
        ('a;b\n1;"2\n3;4\n', delimited.UNCLOSED_QUOTE, 0),
        ('"a;b\n1;2\n', delimited.UNCLOSED_QUOTE, 0),
        ("a;b", None, 0),
        ('\n\na;b\r\n\r\n;\n \n1;"x\n\ny"', None, 3),
        ('a;b\n5" disk;x\ry\n', None, 1),
    ],
)
def test_reports_parse_error_and_record_count(spark, text, fault, records):
    assert tuple(parse_csv_texts(spark, text).select("fault", "linhas").first()) == (
        fault,
        records,
    )


def test_resolves_columns_by_name_using_first_match(spark):
    files_df = parse_csv_texts(
        spark, "Ano;Índice\n1;2", "Unnamed: 0; índice ;ANO;Ano;\n0;3;4;5;", "Outra\n6"
    )
    records_df = delimited.explode_records(
        files_df, ["ano", "indice"], [col("file")]
    ).drop(RECORD_NUMBER)
    assert_same_rows(records_df, [("1", "2", 0), ("4", "3", 1), (None, None, 2)])


def test_preserves_extra_columns_without_name_collisions(spark):
    files_df = parse_csv_texts(
        spark,
        "Ano;Nº revisão;File;Row id;Unnamed: 0;;???\n1;2;3;4;5;6;7",
        'Ano;Perdida\n"1',
    )
    records_df = delimited.explode_records(
        files_df, ["ano"], [col("file")], keep_further=True
    )
    extra_columns = {"no_revisao": "2", "_file_": "3", "_row_id_": "4"}
    assert (
        records_df.first().asDict()
        == {"ano": "1", "file": 0, RECORD_NUMBER: 1} | extra_columns
    )


def test_preserves_all_extra_columns_in_wide_files(spark):
    names = [f"c{number:03}" for number in range(300)]
    files_df = parse_csv_texts(spark, f"{';'.join(names)}\n{';'.join(names)}")
    records_df = delimited.explode_records(
        files_df, ["c000"], [col("file")], keep_further=True
    )
    assert records_df.drop("file", RECORD_NUMBER).first().asDict() == {
        name: name for name in names
    }


def test_preserves_record_numbers_across_blocks(spark):
    count = 60 * ITEMS_PER_BLOCK + 1
    files_df = parse_csv_texts(spark, "n\n" + "\n".join(map(str, range(1, count + 1))))
    records_df = delimited.explode_records(files_df, ["n"], [col("file")])
    assert_same_rows(
        records_df, [(str(number), 0, number) for number in range(1, count + 1)]
    )


def test_large_quoted_field_is_not_truncated(spark):
    value = 'x";\n' * 200_000
    files_df = parse_csv_texts(spark, 'a\n"' + value.replace('"', '""') + '"')
    assert delimited.explode_records(files_df, ["a"], [col("file")]).first().a == value
