"""Test jobs on small datasets against manually calculated results."""

import json
from decimal import Decimal

import pytest

from queixario.functions.numbers import total
from queixario.jobs import JOBS
from tests.support import Landing, assert_same_rows, make_complaint, day, make_site_file

MAX_COUNT = 2**63 - 1


def assign_row_ids(rows):
    return [
        {"data_carga": day(0), "arquivo_origem": "a.csv", **row, "row_id": n}
        for n, row in enumerate(rows)
    ]


def make_bank_row(name, year, quarter, volume, clients=None, **extra_fields):
    extra_fields["quantidade_total_de_clientes_ccs_e_scr"] = clients
    return make_complaint(0, name, volume, year=year, quarter=quarter, **extra_fields)


def report(name, year, period, grade, **extra_fields):
    return dict(
        instituicao_financeira=name,
        ano=year,
        periodo=period,
        tipo_periodo="T",
        nota_final=grade,
        **extra_fields
    )


def make_irregularity_row(name, year, period, description, upheld_count):
    """Build a raw irregularity row for either the bank or the consortium table."""
    return {
        **dict.fromkeys(
            ["instituicao_financeira", "administradora_de_consorcio"], name
        ),
        **dict.fromkeys(["trimestre", "semestre"], period),
        "ano": year,
        "irregularidade": description,
        "quantidade_de_reclamacoes_reguladas_procedentes": upheld_count,
        "quantidade_total_de_reclamacoes": "10",
    }


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    landing = Landing(tmp_path_factory.mktemp("example"))
    bank_rows = [
        make_bank_row("A", 2024, 1, 10, "1000", indice="1,00", categoria="Top 10"),
        make_bank_row("A", 2024, 1, 99, loaded=-1),
        make_bank_row("A", 2024, 2, 20, "1000", indice="2,01", categoria="Top 10"),
        make_bank_row("B", 2024, 1, 6),
        make_bank_row(
            "A", 2025, 1, 12, "0", quantidade_de_reclamacoes_reguladas_procedentes="5"
        ),
        make_bank_row("C", 2025, 1, 5),
        make_bank_row("C", 2026, 3, 1),
    ]
    reports = [
        report(
            "A",
            2021,
            1,
            "4,00",
            adesao_consumidor_gov="SIM",
            num_respostas_fornecidas=7,
        ),
        report("A", 2021, 2, "3,01", num_respostas_fornecidas=1),
    ]
    irregularity_rows = [
        make_irregularity_row("A", "2025", "1º", "Atraso", "2"),
        make_irregularity_row("A", "2025", "3º", "Atraso", "3"),
        make_irregularity_row("B", "2025", "3º", "Atraso", None),
        make_irregularity_row("B", "2025", "3º", "Cobrança", "3"),
        make_irregularity_row(None, "2025", "3º", None, "3"),
        make_irregularity_row("A", "2025", "-", "Atraso", "50"),
        make_irregularity_row("A", None, "4º", "Atraso", "70"),
    ]
    consortium_fields = {"indice": "5", "quantidade_de_clientes_consorciados": "3"}
    catalog_entries = [
        ("trimestre", "1º", "Atraso", "antes"),
        ("trimestre", "1º", "Bloqueio", None),
        ("trimestre", "1º", "Igual", None),
        ("trimestre", "3º", "Atraso", "depois"),
        ("trimestre", "3º", "Cobrança", None),
        ("trimestre", "3º", "Igual", None),
        ("semestre", "1º", "Lance", None),
        ("semestre", "2º", "Sorteio", None),
    ]
    files = {
        "/2024/a.csv": "Ano;Trimestre;Instituição financeira;\n2024;1;A;\n2024;1;D;",
        "/2025/b.csv": "ANO;Trimestre;Instituição financeira\n2025;2;A",
        "/2025/c.csv": " Total ;Unnamed: 1",
        "/2025/d.csv": "Ano\n1;2",
        "/a.pdf": "",
        "/b.pdf": "",
    }
    responses = {
        "/a.pdf": {
            "tipo_documento": "guia",
            "resumo": "Sobre",
            "arquivos_descritos": [{"nome": " x.csv"}] * 2,
        },
        "/b.pdf": {
            "alteracoes": [{"data": "2024"}, {"descricao": "Sai"}],
            "arquivos_descritos": [{"nome": "x.csv"}],
        },
    }
    landing.add(
        "site_files", [make_site_file(path, text) for path, text in files.items()]
    )
    landing.add(
        "document_replies",
        [
            {"path": path, "extracted": json.dumps(response)}
            for path, response in responses.items()
        ],
    )
    landing.add(
        "bank_complaints", assign_row_ids(bank_rows) + assign_row_ids(bank_rows[:1])
    )
    landing.add("ombudsman_reports", assign_row_ids(reports))
    landing.add("bank_irregularities", assign_row_ids(irregularity_rows))
    landing.add(
        "consortium_irregularities",
        assign_row_ids(
            make_irregularity_row(name, "2025", "1º", "Lance", "4") for name in "XY"
        ),
    )
    landing.add(
        "consortium_complaints",
        assign_row_ids(
            make_irregularity_row("X", "2025", semester, None, "4") | consortium_fields
            for semester in "12"
        ),
    )
    catalog_rows = (
        {
            "ano": "2025",
            period_col: label,
            "irregularidade": name,
            "aplicacao": applicability,
        }
        for period_col, label, name, applicability in catalog_entries
    )
    landing.add("irregularity_catalog", assign_row_ids(catalog_rows))
    return landing.path


def test_growth_is_exact_beyond_64_bits_and_rounds_away_from_zero(spark, landing):
    high_volume_rows = [
        make_bank_row(name, year, 1, MAX_COUNT)
        for name, year in (("A", 2020), ("A", 2021), ("B", 2021))
    ]
    low_volume_rows = [
        make_bank_row("A", year, 1, volume)
        for year, volume in ((2029, 0), (2030, 16), (2031, 15))
    ]
    landing.add("bank_complaints", assign_row_ids(high_volume_rows + low_volume_rows))
    growth_df = JOBS["complaint_growth_breakdown"](spark, landing.path).select(
        "ano", "total_atual", "variacao_pct"
    )
    assert_same_rows(
        growth_df,
        [(2021, 2 * MAX_COUNT, 100), (2030, 16, None), (2031, 15, Decimal("-6.3"))],
    )


@pytest.mark.parametrize(("last", "expected"), [(-10, MAX_COUNT - 5), (0, None)])
def test_total_tolerates_intermediate_overflow(spark, last, expected):
    counts_df = spark.createDataFrame(zip([MAX_COUNT, 5, last]), "count long").coalesce(
        1
    )
    assert counts_df.agg(total("count")).first()[0] == expected
