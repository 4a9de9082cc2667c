"""Definitions of the seven silver tables: business keys and column parsing rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, trim, when

from queixario.functions.classes import size_class
from queixario.functions.numbers import read_count, read_grade, read_index, read_int
from queixario.functions.periods import (
    QUARTER,
    SEMESTER_COLUMNS,
    first_number,
    leading_digit,
)
from queixario.functions.text import blank_to_null, is_not_blank
from queixario.operators.cleaning import CleanTable, FieldSpec

_TEXT = FieldSpec(trim)
_REGISTRATION_NUMBER = FieldSpec(blank_to_null)
_ADMINISTRATOR = FieldSpec(trim, "administradora_de_consorcio")
_SIZE_CLASS = FieldSpec(size_class)
_INTEGER = FieldSpec(lambda column: column.try_cast("int"))
_YEAR = FieldSpec(read_int, checked=True)
_API_PERIOD = FieldSpec(leading_digit, checked=True)
_FILE_PERIOD = FieldSpec(first_number, checked=True)
_INDEX = FieldSpec(read_index, checked=True)
_GRADE = FieldSpec(read_grade, checked=True)


def _count_field(source: str, fallback: str | None = None) -> FieldSpec:
    return FieldSpec(read_count, source, fallback, checked=True)


def complaint_volume() -> Column:
    """Return a silver bank row's total complaints, falling back to the answered count that replaced it in 2024."""
    return coalesce("qtd_total_reclamacoes", "qtd_total_reclamacoes_respondidas")


def _unify_period_columns(entries: DataFrame) -> DataFrame:
    """Drop blank catalog entries and combine quarter (banks) and semester (consortia) into period and period type."""
    return entries.filter(is_not_blank("irregularidade")).select(
        "ano",
        coalesce("trimestre", "semestre").alias("periodo"),
        when(isnotnull("trimestre"), "T").otherwise("S").alias("tipo_periodo"),
        *entries.drop("ano", "trimestre", "semestre").columns,
    )


# Each silver table lists its columns in output order, mapped to their published source columns.
BANK_COMPLAINTS = CleanTable(
    subject="bank_complaints",
    source="bank_complaints",
    key=("instituicao_financeira", *QUARTER),
    fields={
        "ano": _YEAR,
        "trimestre": _API_PERIOD,
        "categoria": _TEXT,
        "tipo": _TEXT,
        "cnpj_if": _REGISTRATION_NUMBER,
        "instituicao_financeira": _TEXT,
        "indice": _INDEX,
        "qtd_reclamacoes_reguladas_procedentes": _count_field(
            "quantidade_de_reclamacoes_reguladas_procedentes"
        ),
        "qtd_reclamacoes_reguladas_outras": _count_field(
            "quantidade_de_reclamacoes_reguladas_outras"
        ),
        "qtd_reclamacoes_nao_reguladas": _count_field(
            "quantidade_de_reclamacoes_nao_reguladas"
        ),
        "qtd_total_reclamacoes": _count_field("quantidade_total_de_reclamacoes"),
        "qtd_total_clientes_ccs_scr": _count_field(
            "quantidade_total_de_clientes_ccs_e_scr"
        ),
        "qtd_clientes_ccs": _count_field("quantidade_de_clientes_ccs"),
        "qtd_clientes_scr": _count_field("quantidade_de_clientes_scr"),
        "qtd_clientes_fgc": _count_field("quantidade_de_clientes_fgc"),
        "qtd_total_reclamacoes_respondidas": _count_field(
            "quantidade_total_de_reclamacoes_respondidas"
        ),
        "qtd_reclamacoes_reguladas_proc_extrapoladas": _count_field(
            "quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas"
        ),
        "qtd_reclamacoes_procedentes": _count_field(
            "quantidade_de_reclamacoes_procedentes"
        ),
        "qtd_reclamacoes_procedentes_extrapoladas": _count_field(
            "quantidade_de_reclamacoes_procedentes_extrapoladas"
        ),
        "qtd_total_reclamacoes_analisadas": _count_field(
            "quantidade_total_de_reclamacoes_analisadas"
        ),
        "ano_extracao": _INTEGER,
        "periodo_extracao": _INTEGER,
        "tipo_instituicao": _TEXT,
    },
)

OMBUDSMAN = CleanTable(
    subject="ombudsman",
    source="ombudsman_reports",
    key=("instituicao_financeira", "ano", "periodo", "tipo_periodo"),
    fields={
        "ano": _INTEGER,
        "periodo": _INTEGER,
        "tipo_periodo": _TEXT,
        "categoria": _TEXT,
        "tipo": _TEXT,
        "cnpj_if": _REGISTRATION_NUMBER,
        "instituicao_financeira": _TEXT,
        "num_respostas_fornecidas": _INTEGER,
        "num_respostas_atrasadas": _INTEGER,
        "tempo_medio_respostas": _GRADE,
        "qtd_reclamacoes_proc_qualid": _INTEGER,
        "qtd_reclamacoes_encerradas": _INTEGER,
        "qtd_reclamacoes_proc_ouvidoria": _INTEGER,
        "adesao_consumidor_gov": _TEXT,
        "nota_prazo": _GRADE,
        "nota_qualidade": _GRADE,
        "nota_final": _GRADE,
    },
)

CONSORTIUM_COMPLAINTS = CleanTable(
    subject="consortium_complaints",
    source="consortium_complaints",
    key=("administradora", *SEMESTER_COLUMNS),
    fields={
        "ano": _YEAR,
        "semestre": _API_PERIOD,
        "cnpj_ac": _REGISTRATION_NUMBER,
        "administradora": _ADMINISTRATOR,
        "indice": _INDEX,
        "qtd_reclamacoes_procedentes": _count_field(
            "quantidade_de_reclamacoes_reguladas_procedentes"
        ),
        "qtd_reclamacoes_outras": _count_field(
            "quantidade_de_reclamacoes_reguladas_outras"
        ),
        "qtd_reclamacoes_nao_reguladas": _count_field(
            "quantidade_de_reclamacoes_nao_reguladas"
        ),
        "qtd_total_reclamacoes": _count_field("quantidade_total_de_reclamacoes"),
        "qtd_clientes_consorciados": _count_field(
            "quantidade_de_clientes_consorciados"
        ),
        "ano_extracao": _INTEGER,
        "periodo_extracao": _INTEGER,
    },
)

BANK_IRREGULARITIES = CleanTable(
    subject="bank_irregularities",
    source="bank_irregularities",
    key=("instituicao_financeira", *QUARTER, "irregularidade"),
    fields={
        "ano": _YEAR,
        "trimestre": _FILE_PERIOD,
        "categoria": _SIZE_CLASS,
        "tipo": _TEXT,
        "cnpj_if": _REGISTRATION_NUMBER,
        "instituicao_financeira": _TEXT,
        "irregularidade": _TEXT,
        "qtd_procedentes": _count_field(
            "quantidade_de_reclamacoes_procedentes",
            fallback="quantidade_de_reclamacoes_reguladas_procedentes",
        ),
        "qtd_outras": _count_field("quantidade_de_reclamacoes_reguladas_outras"),
        "qtd_nao_reguladas": _count_field("quantidade_de_reclamacoes_nao_reguladas"),
        "qtd_total": _count_field("quantidade_total_de_reclamacoes"),
        "qtd_procedentes_extrapoladas": _count_field(
            "quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas"
        ),
        "arquivo_origem": _TEXT,
    },
)

CONSORTIUM_IRREGULARITIES = CleanTable(
    subject="consortium_irregularities",
    source="consortium_irregularities",
    key=("administradora", *SEMESTER_COLUMNS, "irregularidade"),
    fields={
        "ano": _YEAR,
        "semestre": _FILE_PERIOD,
        "cnpj_ac": _REGISTRATION_NUMBER,
        "administradora": _ADMINISTRATOR,
        "irregularidade": _TEXT,
        "qtd_procedentes": _count_field(
            "quantidade_de_reclamacoes_reguladas_procedentes"
        ),
        "qtd_outras": _count_field("quantidade_de_reclamacoes_reguladas_outras"),
        "qtd_nao_reguladas": _count_field("quantidade_de_reclamacoes_nao_reguladas"),
        "qtd_total": _count_field("quantidade_total_de_reclamacoes"),
        "arquivo_origem": _TEXT,
    },
)

IRREGULARITY_CATALOG = CleanTable(
    subject="irregularity_catalog",
    source="irregularity_catalog",
    key=("irregularidade", "ano", "periodo", "tipo_periodo", "tipo"),
    fields={
        "ano": _YEAR,
        "trimestre": _FILE_PERIOD,
        "semestre": _FILE_PERIOD,
        "tipo": _TEXT,
        "irregularidade": _TEXT,
        "aplicacao": _TEXT,
    },
    finish=_unify_period_columns,
    keeps_load_time=False,
)

CONGLOMERATE_COMPLAINTS = CleanTable(
    subject="conglomerate_complaints",
    source="conglomerate_complaints",
    key=("instituicao_financeira", "cnpj_if", *QUARTER),
    fields={
        "ano": _YEAR,
        "trimestre": _FILE_PERIOD,
        "categoria": _SIZE_CLASS,
        "tipo": _TEXT,
        "cnpj_if": _REGISTRATION_NUMBER,
        "conglomerado": _TEXT,
        "instituicao_financeira": _TEXT,
        "indice": _INDEX,
        "qtd_total_respondidas": _count_field(
            "quantidade_total_de_reclamacoes_respondidas"
        ),
        "qtd_procedentes": _count_field("quantidade_de_reclamacoes_procedentes"),
        "qtd_procedentes_extrapoladas": _count_field(
            "quantidade_de_reclamacoes_procedentes_extrapoladas"
        ),
        "qtd_analisadas": _count_field("quantidade_total_de_reclamacoes_analisadas"),
        "arquivo_origem": _TEXT,
    },
)

API_TABLES = (BANK_COMPLAINTS, OMBUDSMAN, CONSORTIUM_COMPLAINTS)
FROM_SITE = (
    BANK_IRREGULARITIES,
    CONSORTIUM_IRREGULARITIES,
    IRREGULARITY_CATALOG,
    CONGLOMERATE_COMPLAINTS,
)
CLEAN_TABLES = (*API_TABLES, *FROM_SITE)
