import json
import random
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when
from pyspark.sql.types import DecimalType

from queixario.functions import classes, numbers, periods, text


def apply_column_function(spark, function, inputs, schema="value string"):
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in inputs], schema
    )
    return [
        result for (result,) in df.select(function(*map(col, df.columns))).collect()
    ]


def assert_cases(spark, function, cases, schema="value string"):
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, schema),
                strict=True,
            )
        )
        == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_count_parsing_accepts_only_signed_ascii_digits(either_mode):
    valid_cases = {
        " 12  ": 12,
        "+7": 7,
        "-0": 0,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "1.234",
        "12,5",
        "n/d",
        "-",
        "1e3",
        "\t5",
        "5\n",
        "٣",
        str(2**63),
    ]
    assert_cases(
        either_mode, numbers.read_count, valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_cases(
        either_mode, numbers.read_int, {"2147483647": 2**31 - 1, "2147483648": None}
    )


def test_index_parsing_ignores_dots_and_rounds_half_up(either_mode):
    valid_cases = {
        " 1.234,56 ": "1234.56",
        "1.234,565": "1234.57",
        "-0,005": "-0.01",
        "3.14": "314",
        ",5": "0.5",
    }
    invalid_inputs = [None, " ", ".", "1,2,3", "1e2", "99.999.999,995"]
    cases = {raw: Decimal(value) for raw, value in valid_cases.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert_cases(either_mode, numbers.read_index, cases)


def test_grade_parsing_accepts_comma_or_dot_decimal_separator(either_mode):
    cases = {
        "3,14": Decimal("3.14"),
        "3.14": Decimal("3.14"),
        "2,9999995": 3,
        "1.234,5": None,
        "10000": None,
    }
    assert_cases(either_mode, numbers.read_grade, cases)


def test_parses_period_labels(either_mode):
    labels = ["1º", " 2º", "P3", "12º", "-", "99999999999", None]
    assert apply_column_function(either_mode, periods.leading_digit, labels) == [
        1,
        None,
        None,
        1,
        None,
        9,
        None,
    ]
    assert apply_column_function(either_mode, periods.first_number, labels) == [
        1,
        2,
        3,
        12,
        None,
        None,
        None,
    ]


def test_rate_requires_positive_client_count(spark):
    cases = {
        (46204, 110411000): Decimal("418.47"),
        (1, 0): None,
        (1, -5): None,
        (1, None): None,
        (None, 1): None,
    }
    assert_cases(spark, numbers.per_million, cases, "count bigint, clients bigint")


def test_rate_is_rounded_exactly_once(spark):
    rng = random.Random(0)
    just_below_midpoint = (10**10 - 1, 2 * 10**18)
    pairs = [
        just_below_midpoint,
        (1, 2 * 10**8),
        (-1, 2 * 10**8),
        (2**63 - 1, 1),
        (-(2**63), 3),
    ]
    pairs += [
        (rng.randrange(-(10**digits), 10**digits), rng.randrange(1, 10**digits))
        for digits in range(1, 19)
    ]
    with localcontext(prec=80):
        rates = (Decimal(count) * 10**6 / clients for count, clients in pairs)
        expected = [rate.quantize(Decimal("0.01"), ROUND_HALF_UP) for rate in rates]
    assert (
        apply_column_function(
            spark, numbers.per_million, pairs, "count bigint, clients bigint"
        )
        == expected
    )


def test_mean_is_rounded_exactly_once(spark):
    index_col = (
        when(col("id") < 10_000, Decimal("0.01")).otherwise(0).cast(numbers.INDEX_TYPE)
    )
    mean_df = spark.range(20_001).agg(
        numbers.rounded_mean(index_col, DecimalType(11, 2)), F.round(avg(index_col), 2)
    )
    assert tuple(mean_df.first()) == (Decimal("0.00"), Decimal("0.01"))


def test_total_returns_null_on_overflow(either_mode):
    assert either_mode.range(2).agg(numbers.total(lit(2**62))).first()[0] is None


def test_sanitised_name_matches_nfkd_reference_for_all_latin1_characters(spark):
    headers = [
        "Instituição financeira",
        " A - B ",
        "_data__carga",
        "",
        *(f"a{chr(code)}B" for code in range(256)),
    ]

    def sanitise_in_python(header):
        ascii_text = (
            unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode()
        )
        return "_".join(re.findall("[a-z0-9]+", ascii_text.lower()))

    assert apply_column_function(spark, text.sanitised_name, headers) == [
        sanitise_in_python(header) for header in headers
    ]


def test_normalises_name_to_lowercase_alphanumeric(spark):
    cases = {
        "Ação S.A. (conglomerado)": "acaosa",
        "ﬁn Nº２": "finno2",
        "…": "",
        None: None,
    }
    assert_cases(spark, text.folded_name, cases)


def test_extracts_file_name_and_parent_folder(spark):
    assert_cases(spark, text.file_name, {"/drop/2025/a.csv": "a.csv", "a.csv": "a.csv"})
    assert_cases(spark, text.parent_folder, {"/drop/2025/a.csv": "2025", "a.csv": None})


def test_risk_thresholds_are_exclusive(spark):
    cases = {
        (1001, 1.99): "CRÍTICO",
        (1001, 2.0): "ALTO",
        (1000, 1.0): "ALTO",
        (501, 3.0): "MÉDIO",
        (500, 1.0): "MÉDIO",
        (101, 3.5): "BAIXO",
        (100, 0.0): "BAIXO",
        (5000, None): None,
        (None, 1.0): None,
    }
    assert_cases(spark, classes.risk_class, cases, "volume bigint, grade double")


def test_size_class(spark):
    assert_cases(
        spark,
        classes.size_class,
        {"Top 15": "Top", " Top": "Demais", "Mais de quatro": "Demais", None: "Demais"},
    )


def test_theme_follows_keyword_list_precedence(spark):
    assert_cases(
        spark,
        classes.keyword_theme,
        {"Tarifa do CARTÃO": "Cartões", "cartao": "Outros", None: "Outros"},
    )
