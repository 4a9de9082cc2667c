"""Generate small landing tables of edge cases. All data is synthetic and deliberately malformed for testing.

Values are sampled from short lists, so duplicate keys, tied load timestamps and repeated metrics
are far more common than in real data.
"""

import csv
import io
import json
import random
from datetime import datetime

from tests.support import get_column_types, day

BLANKS = [None, "", " "]
NAMES = [
    *(f"BANCO {letter}" for letter in "ABCDEFGHIJKLMNOP"),
    *[
        "BANCO A (conglomerado)",
        "BANCO B (conglomerado) (conglomerado)",
        " BANCO A ",
        "banco a",
        "BANCO\u00a0A",
    ],
    *[
        "ÁGUA S.A.",
        "AGUA SA",
        "AGUAS SA",
        'CASA "X"; FILIAL',
        "(conglomerado)",
        "...",
        "\U0001f3e6",
        "\ufffd",
        *BLANKS,
    ],
]
LABELS = [
    *["1º", "2º", "4º"] * 4,
    "3",
    "1°",
    " 1º",
    "P1",
    "-",
    "12º",
    "0",
    "٣",
    "99999999999º",
    *BLANKS,
]
COUNTS = [
    *["0", "1", "1", "7", "100", "101", "500", "501", "1000", "1001", "5000", "5000"],
    *[
        "+8",
        "-3",
        " 12  ",
        "007",
        "1.234",
        "12,5",
        "n/d",
        "1e3",
        "\t5",
        "5\n",
        "5\u00a0",
        "1 2",
        "-",
    ],
    *["3000000000", "9223372036854775808", "1" * 40, *BLANKS, None, None],
]
INDEXES = [
    "58,84",
    " 1.234,565 ",
    "0,005",
    "-0,005",
    "1.2.3",
    "7",
    "99.999.999,994",
    "99.999.999,995",
    "1,2,3",
    "1e2",
]
GRADES = [
    "0,5",
    "1,99",
    "2",
    "2.9999995",
    "3",
    "3,4999994",
    "3,5",
    " 4.25 ",
    "-1",
    "1.234,5",
    "9999,9999995",
    "NaN",
]
# The last timestamp does not exist in São Paulo: it falls in a daylight saving time gap.
TIMES = [
    day(0),
    day(0),
    day(1),
    day(2),
    datetime(2026, 1, 1, 23, 59, 59, 999999),
    datetime(2018, 11, 4, 0, 30),
]
TEXTS = {
    "ano": [
        *["2020", "2021", "2025"] * 5,
        "2026",
        " 2025 ",
        "+2025",
        "-1",
        "2147483648",
        "n/d",
        *BLANKS,
    ],
    "trimestre": LABELS,
    "semestre": LABELS,
    "tipo_periodo": ["T", "T", "T", "T", " T ", "S", "t", *BLANKS],
    "categoria": [
        "Top 15",
        " Top 15",
        "top",
        "Mais de quatro milhões",
        "Demais",
        *BLANKS,
    ],
    "tipo": ["Grupo", " Individual", *BLANKS],
    "cnpj_if": [*map(str, range(200)), " 1 ", "01", *BLANKS * 200],
    "cnpj_ac": ["1", "2", *BLANKS],
    "instituicao_financeira": NAMES,
    "administradora_de_consorcio": NAMES,
    "conglomerado": ["GRUPO A", " GRUPO A", "grupo a", *BLANKS],
    "irregularidade": [
        *(f"Falha {number}" for number in range(10)),
        *[
            "Tarifa do CARTÃO",
            "cartao",
            ' Conta; de "pagamento" ',
            "Conta\nencerrada",
            "Conta\u00a0",
            "1",
            *BLANKS,
        ],
    ],
    "aplicacao": ["Sempre", " Duas\r\nlinhas ", *BLANKS],
    "adesao_consumidor_gov": ["SIM", " SIM", "sim", "NÃO", *BLANKS],
    "indice": [*INDEXES, *BLANKS],
    "tipo_instituicao": ["Bancos e financeiras", " Bancos e financeiras "],
    "arquivo_origem": ["a.csv", " b.csv"],
}
NUMBERS = {
    "ano": [*[2020, 2021] * 5, 2025, 2**31, None],
    "periodo": [1, 1, 2, 2, 4, 4, 5, None],
    "ano_extracao": [2020, 2025],
    "periodo_extracao": [1, 2, 4],
}

HEADER_CELLS = {
    "Ano": "ano",
    "Trimestre": "trimestre",
    "Semestre": "semestre",
    "Categoria": "categoria",
    "Tipo": "tipo",
    "CNPJ IF": "cnpj_if",
    "Instituição financeira": "instituicao_financeira",
    "Administradora de consórcio": "administradora_de_consorcio",
    "Conglomerado": "conglomerado",
    "Irregularidade": "irregularidade",
    "Aplicação": "aplicacao",
    "Índice": "indice",
}
BANK_LAYOUT = [
    "Ano",
    "Trimestre",
    "Instituição financeira",
    "Índice",
    "Quantidade total de reclamações",
]
CONSORTIUM_LAYOUT = [
    "Ano",
    "Semestre",
    "Administradora de consórcio",
    "Quantidade total de reclamações",
]
LAYOUTS = [
    BANK_LAYOUT,
    BANK_LAYOUT,
    CONSORTIUM_LAYOUT,
    [*BANK_LAYOUT, "Irregularidade"],
    [*BANK_LAYOUT, "Irregularidade", "Aplicação"],
    [*CONSORTIUM_LAYOUT, "Irregularidade"],
    [*BANK_LAYOUT, "Conglomerado", "CNPJ IF"],
    ["Ano", "Trimestre", "Tipo", "Irregularidade", "Aplicação"],
    ["Ano", "Semestre", "Irregularidade", "Aplicação", "Conglomerado"],
    ["Canal"],
]
EXTRA_HEADER_CELLS = [
    *[
        "",
        " ",
        "Unnamed: 0",
        "ANO",
        "Ano",
        "???",
        "Data carga",
        "Trimestre num",
        "Nº de revisão",
        "Row id",
        "Records",
    ],
    *[
        "Categoria",
        "Quantidade de reclamações procedentes",
        "Quantidade de reclamações reguladas - procedentes",
    ],
    *["Quantidade total de clientes \x96 CCS e SCR", "Nota; com\nquebra"],
]
REPORT_FIELDS = {
    "Ano": [*NUMBERS["ano"], "2020", 2020.5],
    "Periodo": [*NUMBERS["periodo"], True],
    "TipoPeriodo": TEXTS["tipo_periodo"],
    "InstituicaoFinanceira": NAMES,
    "NumeroRespostasFornecidas": [3, -3, 10**20, 1.5, "3", [3], {"Ano": 1}, None],
    "NotaFinal": [*GRADES, 3, 2.5, None],
    "notafinal": ["5"],
}


def write_edge_case_tables(landing, seed):
    rng = random.Random(seed)
    row_counts = {
        "bank_complaints": 900,
        "ombudsman_reports": 500,
        "consortium_complaints": 300,
        "bank_irregularities": 1500,
        "consortium_irregularities": 400,
        "conglomerate_complaints": 300,
        "irregularity_catalog": 120,
    }
    for table, row_count in row_counts.items():
        rows = [make_raw_row(rng, table, row_id) for row_id in range(-5, row_count)]
        rows += rng.choices(rows, k=row_count // 10)
        rng.shuffle(rows)
        landing.add(table, rows[::2])
        landing.add(table, rows[1::2])
    landing.add(
        "api_responses", [make_response(rng, response_id) for response_id in range(120)]
    )
    landing.add("site_files", [make_drop_file(rng, file_id) for file_id in range(150)])
    landing.add(
        "document_replies", [make_reply(rng, file_id) for file_id in range(0, 200, 3)]
    )
    label_choices = {
        "irregularidade": TEXTS["irregularidade"],
        "macro_categoria": ["A", " B", *BLANKS],
        "conjunto": ["treino", "teste", None],
    }
    landing.add(
        "irregularity_labels", [sample_fields(rng, label_choices) for _ in range(60)]
    )


def sample_fields(rng, choices):
    return {name: rng.choice(values) for name, values in choices.items()}


def sample_partial_fields(rng, choices):
    return {
        name: value
        for name, value in sample_fields(rng, choices).items()
        if rng.random() < 0.9
    }


def make_text_value(rng, column):
    return rng.choice(
        [*GRADES, *BLANKS]
        if column.startswith(("nota_", "tempo_"))
        else TEXTS.get(column, COUNTS)
    )


def make_raw_row(rng, table, row_id):
    row = {
        name: (
            make_text_value(rng, name)
            if dtype == "string"
            else rng.choice(NUMBERS.get(name, [0, 1, 9, 2**31, None]))
        )
        for name, dtype in get_column_types(table).items()
    }
    return row | {"row_id": row_id, "data_carga": rng.choice(TIMES)}


def make_csv_content(rng, layout):
    header = [*layout, *rng.sample(EXTRA_HEADER_CELLS, rng.randrange(4))]
    rng.shuffle(header)
    records = [
        [make_text_value(rng, HEADER_CELLS.get(cell, cell)) for cell in header]
        for _ in range(rng.randrange(40))
    ]
    edge_case_rows = [
        [],
        [None] * len(header),
        *(record[:2] for record in records[:1]),
        *records[:2],
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer,
        delimiter=";",
        quoting=quoting,
        lineterminator=rng.choice(["\n", "\r\n"]),
    )
    writer.writerows(
        [
            [],
            [rng.choice([cell, cell, f" {cell} "]) for cell in header],
            *edge_case_rows,
            *records,
        ]
    )
    text = buffer.getvalue()
    variants = [text] * 12 + [
        text.rstrip("\r\n"),
        text + '1;"never closed',
        text + ";" * len(header),
        "",
        "\r\n\n",
    ]
    return rng.choice(variants).encode("latin-1", "replace")


def make_json_text(rng, value):
    text = json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return rng.choice(
        [text] * 15 + [text[:-1], text[: len(text) // 2], f"{text} x", "", "{}"]
    )


def period_catalog(rng):
    type_choices = [
        [],
        [{"tipo": "Consorcios"}] * 2,
        [{"tipo": "consorcios"}],
        [None, 1, {"tipo": "Consorcios"}],
        None,
    ]

    def make_period():
        return sample_partial_fields(
            rng, {"periodo": [1, 1, 2, None, "4"], "tipos": type_choices}
        )

    def make_frequency():
        periods = [make_period() for _ in range(4)]
        return sample_partial_fields(
            rng,
            {
                "periodicidade": ["SEMESTRAL", "SEMESTRAL", "MENSAL", None],
                "periodos": [periods],
            },
        )

    def make_year():
        frequencies = [make_frequency() for _ in range(3)]
        return sample_partial_fields(
            rng,
            {
                "ano": [2020, 2025, None],
                "periodicidades": [frequencies, frequencies, "none"],
            },
        )

    return {"anos": [make_year() for _ in range(4)]}


def make_response(rng, response_id):
    period_choices = {
        "Ano": [2020, 2025, None, "2016"],
        "Periodo": [1, 2],
        "TipoPeriodo": ["T", "T", "", None],
    }
    periods = [sample_partial_fields(rng, period_choices) for _ in range(6)] * 2
    reports = [
        *(sample_partial_fields(rng, REPORT_FIELDS) for _ in range(rng.randrange(60))),
        None,
        7,
    ]
    bodies = {
        ("bank_csv", "TRIMESTRAL"): make_csv_content(rng, BANK_LAYOUT),
        ("consortium_csv", "SEMESTRAL"): make_csv_content(rng, CONSORTIUM_LAYOUT),
        ("ombudsman_report", "T"): make_json_text(rng, {"value": reports}).encode(),
        ("ombudsman_periods", None): make_json_text(rng, {"value": periods}).encode(),
        ("period_catalog", None): make_json_text(rng, period_catalog(rng)).encode(),
    }
    (endpoint, frequency), body = rng.choice(list(bodies.items()))
    choices = {
        "ano": [2020, 2020, 2025, 2025, 2016, None],
        "periodicidade": [*[frequency] * 7, None],
        "periodo": [1, 1, 2, 2, 4, 5],
        "status": [*[200] * 12, 204, 500, None],
        "body": [*[body] * 15, None, b"\xff\xfe"],
        "fetched_at": TIMES,
    }
    return {"response_id": response_id, "endpoint": endpoint} | sample_fields(
        rng, choices
    )


def make_drop_file(rng, file_id):
    folder = rng.choice(
        ["/drop/a/2025/", "/drop/b/2025/", "/drop/b/again/avulsos/", ""]
    )
    extension = rng.choice([*["csv"] * 12, "CSV", "PDF"])
    path = (
        f"/drop/{file_id}.pdf" if file_id % 5 == 0 else f"{folder}{file_id}.{extension}"
    )
    return {
        "path": path,
        "content": make_csv_content(rng, rng.choice(LAYOUTS)),
        "received_at": rng.choice(TIMES),
    }


def make_reply(rng, file_id):
    change = sample_partial_fields(
        rng, {"data": ["01/2024", None], "descricao": [' "Sai" ', None]}
    )
    file = sample_partial_fields(
        rng,
        {
            "nome": ["a.csv", " a.csv", "A.csv", " "],
            "periodicidade": ["mensal ", "", None],
        },
    )
    extracted_choices = {
        "tipo_documento": ["guia", "mudanças", None],
        "resumo": [" Ação ", "", None],
        "alteracoes": [[change, None, change], [], None, "none"],
        "arquivos_descritos": [[file, file], [file, 3], [], None],
    }
    parsed_choices = {
        "metadata": [{"id": file_id}],
        "error_status": [None, None, [], "null"],
    }
    json_fields = {
        name: rng.choice(
            [*[make_json_text(rng, sample_partial_fields(rng, choices))] * 9, None]
        )
        for name, choices in {
            "parsed": parsed_choices,
            "extracted": extracted_choices,
        }.items()
    }
    return {"path": f"/drop/{file_id}.pdf", **json_fields}
