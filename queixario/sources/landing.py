"""Schemas and readers for the landing folder, which has one `<name>.parquet` file or folder per input table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from queixario import settings

# Sanitised names of the published columns in each CSV layout.
BANK_COMPLAINT_COLUMNS = (
    "ano",
    "trimestre",
    "categoria",
    "tipo",
    "cnpj_if",
    "instituicao_financeira",
    "indice",
    "quantidade_de_reclamacoes_reguladas_procedentes",
    "quantidade_de_reclamacoes_reguladas_outras",
    "quantidade_de_reclamacoes_nao_reguladas",
    "quantidade_total_de_reclamacoes",
    "quantidade_total_de_clientes_ccs_e_scr",
    "quantidade_de_clientes_ccs",
    "quantidade_de_clientes_scr",
    "quantidade_de_clientes_fgc",
    "quantidade_total_de_reclamacoes_respondidas",
    "quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas",
    "quantidade_de_reclamacoes_procedentes",
    "quantidade_de_reclamacoes_procedentes_extrapoladas",
    "quantidade_total_de_reclamacoes_analisadas",
)
CONSORTIUM_COMPLAINT_COLUMNS = (
    "ano",
    "semestre",
    "cnpj_ac",
    "administradora_de_consorcio",
    "indice",
    "quantidade_de_reclamacoes_reguladas_procedentes",
    "quantidade_de_reclamacoes_reguladas_outras",
    "quantidade_de_reclamacoes_nao_reguladas",
    "quantidade_total_de_reclamacoes",
    "quantidade_de_clientes_consorciados",
)
BANK_IRREGULARITY_COLUMNS = (
    "ano",
    "trimestre",
    "categoria",
    "tipo",
    "cnpj_if",
    "instituicao_financeira",
    "irregularidade",
    "quantidade_de_reclamacoes_procedentes",
    "quantidade_de_reclamacoes_reguladas_procedentes",
    "quantidade_de_reclamacoes_reguladas_outras",
    "quantidade_de_reclamacoes_nao_reguladas",
    "quantidade_total_de_reclamacoes",
    "quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas",
)
CONSORTIUM_IRREGULARITY_COLUMNS = (
    "ano",
    "semestre",
    "cnpj_ac",
    "administradora_de_consorcio",
    "irregularidade",
    "quantidade_de_reclamacoes_reguladas_procedentes",
    "quantidade_de_reclamacoes_reguladas_outras",
    "quantidade_de_reclamacoes_nao_reguladas",
    "quantidade_total_de_reclamacoes",
)
CONGLOMERATE_COMPLAINT_COLUMNS = (
    "ano",
    "trimestre",
    "categoria",
    "tipo",
    "cnpj_if",
    "conglomerado",
    "instituicao_financeira",
    "indice",
    "quantidade_total_de_reclamacoes_respondidas",
    "quantidade_de_reclamacoes_procedentes",
    "quantidade_de_reclamacoes_procedentes_extrapoladas",
    "quantidade_total_de_reclamacoes_analisadas",
)
IRREGULARITY_CATALOG_COLUMNS = (
    "ano",
    "trimestre",
    "semestre",
    "tipo",
    "irregularidade",
    "aplicacao",
)

# Ombudsman report fields as (JSON key, raw column name, data type).
OMBUDSMAN_FIELDS = (
    ("Ano", "ano", "bigint"),
    ("Periodo", "periodo", "bigint"),
    ("TipoPeriodo", "tipo_periodo", "string"),
    ("Categoria", "categoria", "string"),
    ("Tipo", "tipo", "string"),
    ("CnpjIf", "cnpj_if", "string"),
    ("InstituicaoFinanceira", "instituicao_financeira", "string"),
    ("NumeroRespostasFornecidas", "num_respostas_fornecidas", "bigint"),
    ("NumeroRespostasAtrasadas", "num_respostas_atrasadas", "bigint"),
    ("TempoMedioRespostas", "tempo_medio_respostas", "string"),
    ("QuantidadeReclamacoesProcQualid", "qtd_reclamacoes_proc_qualid", "bigint"),
    ("QuantidadeReclamacoesEncerradas", "qtd_reclamacoes_encerradas", "bigint"),
    ("QuantidadeReclamacoesProcOuvidoria", "qtd_reclamacoes_proc_ouvidoria", "bigint"),
    ("AdesaoConsumidorGov", "adesao_consumidor_gov", "string"),
    ("NotaPrazo", "nota_prazo", "string"),
    ("NotaQualidade", "nota_qualidade", "string"),
    ("NotaFinal", "nota_final", "string"),
)


def _build_raw_schema(source_columns: Iterable[str], metadata_ddl: str) -> str:
    columns_ddl = ", ".join(f"{name} string" for name in source_columns)
    return f"row_id bigint, {columns_ddl}, {metadata_ddl}, data_carga timestamp_ntz"


_REQUEST_METADATA_DDL = "ano_extracao int, periodo_extracao int"
_FILE_METADATA_DDL = "arquivo_origem string"
_OMBUDSMAN_DDL = ", ".join(
    f"{column} {data_type}" for _, column, data_type in OMBUDSMAN_FIELDS
)

SCHEMAS = {
    "api_responses": (
        "response_id bigint, endpoint string, ano int, periodicidade string, periodo int, "
        "status int, body binary, fetched_at timestamp_ntz"
    ),
    "site_files": "path string, content binary, received_at timestamp_ntz",
    "document_replies": "path string, parsed string, extracted string",
    "bank_complaints": _build_raw_schema(
        BANK_COMPLAINT_COLUMNS, f"{_REQUEST_METADATA_DDL}, tipo_instituicao string"
    ),
    "ombudsman_reports": f"row_id bigint, {_OMBUDSMAN_DDL}, data_carga timestamp_ntz",
    "consortium_complaints": _build_raw_schema(
        CONSORTIUM_COMPLAINT_COLUMNS, _REQUEST_METADATA_DDL
    ),
    "bank_irregularities": _build_raw_schema(
        BANK_IRREGULARITY_COLUMNS, _FILE_METADATA_DDL
    ),
    "consortium_irregularities": _build_raw_schema(
        CONSORTIUM_IRREGULARITY_COLUMNS, _FILE_METADATA_DDL
    ),
    "conglomerate_complaints": _build_raw_schema(
        CONGLOMERATE_COMPLAINT_COLUMNS, _FILE_METADATA_DDL
    ),
    "irregularity_catalog": _build_raw_schema(
        IRREGULARITY_CATALOG_COLUMNS, _FILE_METADATA_DDL
    ),
    "irregularity_labels": "irregularidade string, macro_categoria string, conjunto string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from older files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of incoming Parquet files."""
    batch_size = settings.BYTES_PER_BATCH.get(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_size
    )
    # Use a glob: a plain path must be a folder, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
