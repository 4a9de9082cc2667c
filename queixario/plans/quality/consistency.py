"""Cross-table consistency checks on irregularity descriptions, totals and institution names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    trim,
    try_subtract,
    when,
    zeroifnull,
)

from queixario.functions.numbers import total
from queixario.functions.periods import QUARTER
from queixario.functions.text import folded_name, is_not_blank, strip_group_suffix
from queixario.operators.joins import join_lookup
from queixario.operators.typos import find_pairs_within_one_edit
from queixario.plans.silver.tables import (
    BANK_COMPLAINTS,
    BANK_IRREGULARITIES,
    IRREGULARITY_CATALOG,
    OMBUDSMAN,
)
from queixario.storage.scratch import checkpoint_rows
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace


def find_missing_from_catalog(
    irregularities: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the reported irregularities that are missing from their quarter's catalog.

    Aggregates before joining to avoid skew, as one description can account for much of the table.
    """
    join_key = [*QUARTER, "irregularidade"]
    reported = (
        irregularities.dropna(subset=QUARTER)
        .filter(is_not_blank("irregularidade"))
        .groupBy(*join_key)
        .agg(
            count("*").alias("linhas"),
            total("qtd_procedentes").alias("total_procedentes"),
        )
    )
    quarterly_catalog = catalog.filter(col("tipo_periodo") == "T").withColumnRenamed(
        "periodo", "trimestre"
    )
    catalog_descriptions = (
        catalog.select("irregularidade").distinct().withColumn("listed", lit(True))
    )
    return (
        reported.join(quarterly_catalog, join_key, "left_anti")
        .join(catalog_descriptions, "irregularidade", "left")
        .select(*reported.columns, isnotnull("listed").alias("em_outro_periodo"))
    )


def reconcile_published_totals(
    irregularities: DataFrame, complaints: DataFrame
) -> DataFrame:
    join_key = list(BANK_COMPLAINTS.key)
    totals = (
        irregularities.dropna(subset=QUARTER)
        .filter(is_not_blank("instituicao_financeira"))
        .groupBy(*join_key)
        .agg(total("qtd_procedentes").alias("soma_irregularidades"))
    )
    upheld_count = coalesce(
        "qtd_reclamacoes_procedentes", "qtd_reclamacoes_reguladas_procedentes"
    )
    diff = try_subtract("soma_irregularidades", "total_publicado")
    return totals.join(
        complaints.select(*join_key, upheld_count.alias("total_publicado")),
        join_key,
        "left",
    ).select(
        *QUARTER,
        "instituicao_financeira",
        "soma_irregularidades",
        "total_publicado",
        diff.alias("diferenca"),
        when(diff == 0, "igual")
        .when(diff != 0, "diferente")
        .otherwise("sem_dado")
        .alias("situacao"),
    )


def propose_name_matches(
    raw_reports: DataFrame, raw_complaints: DataFrame
) -> DataFrame:
    """Return the closest complaint name and the candidate count for each ombudsman name with no exact match.

    Candidates are all complaint names within edit distance 1, ignoring case, accents and punctuation.
    Spelling variants are aggregated by normalised name, so they are never compared individually.
    """
    complaint_names = _select_institution_names(raw_complaints).select(
        strip_group_suffix("name").alias("name"), lit(True).alias("known")
    )
    names = checkpoint_rows(
        complaint_names.union(
            _select_institution_names(raw_reports).withColumn("known", lit(False))
        )
        .groupBy("name")
        .agg(bool_or("known").alias("known"))
        .withColumn("form", folded_name("name"))
    )
    unmatched = names.filter(~col("known"))
    name_variants = (
        names.filter(col("known") & (col("form") != ""))
        .groupBy(col("form").alias("known_form"))
        .agg(count("*").alias("spellings"), F.min("name").alias("nome_reclamacoes"))
    )
    normalised_unmatched = unmatched.filter(col("form") != "").select("form").distinct()
    best_matches = (
        find_pairs_within_one_edit(
            normalised_unmatched, name_variants.select("known_form")
        )
        .join(name_variants, "known_form")
        .groupBy("form")
        .agg(
            F.min(struct("distance", "nome_reclamacoes")).alias("best"),
            F.sum("spellings").alias("candidatos"),
        )
    )
    return join_lookup(
        unmatched, checkpoint_rows(best_matches), ["form"], "left"
    ).select(
        col("name").alias("nome_ouvidoria"),
        "best.nome_reclamacoes",
        col("best.distance").alias("distancia"),
        zeroifnull("candidatos").alias("candidatos"),
    )


def uncatalogued_irregularities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find reported bank irregularities whose description is missing from that quarter's catalog."""
    workspace = Workspace(spark, data_dir, warehouse)
    return find_missing_from_catalog(
        workspace.clean(BANK_IRREGULARITIES), workspace.clean(IRREGULARITY_CATALOG)
    )


def irregularity_total_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile each institution's upheld complaints, summed over its irregularities, with its published total."""
    workspace = Workspace(spark, data_dir, warehouse)
    return reconcile_published_totals(
        workspace.clean(BANK_IRREGULARITIES), workspace.clean(BANK_COMPLAINTS)
    )


def ombudsman_name_matching(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Suggest a fuzzy-matched complaint name for each misspelt ombudsman name, whose grades otherwise fail to join."""
    workspace = Workspace(spark, data_dir, warehouse)
    return propose_name_matches(
        workspace.raw(OMBUDSMAN), workspace.raw(BANK_COMPLAINTS)
    )


def _select_institution_names(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(is_not_blank("instituicao_financeira")).select(
        trim("instituicao_financeira").alias("name")
    )
