"""Entity resolution for institutions, which can change names and take over registration numbers (CNPJs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from queixario.functions.numbers import decimal_sum
from queixario.functions.text import is_not_blank
from queixario.operators.components import find_connected_components
from queixario.operators.skew import with_group_totals
from queixario.plans.silver.tables import BANK_COMPLAINTS, complaint_volume
from queixario.storage.scratch import checkpoint_rows
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

_NAME_COLUMN = "instituicao_financeira"


def resolve_entities(complaints: DataFrame) -> DataFrame:
    """Map each institution name to its entity: the connected component of names linked by shared CNPJs."""
    valid_complaints = complaints.filter(is_not_blank(_NAME_COLUMN))
    name_cnpj_pairs = checkpoint_rows(
        valid_complaints.groupBy(_NAME_COLUMN, "cnpj_if").agg(
            decimal_sum(complaint_volume()).alias("volume")
        )
    )
    edges = name_cnpj_pairs.filter(isnotnull("cnpj_if"))
    # Assign each CNPJ to a single name so the entity's distinct count can be computed as a sum.
    assigned_cnpjs = (
        edges.groupBy("cnpj_if")
        .agg(F.min(_NAME_COLUMN).alias(_NAME_COLUMN))
        .withColumn("numbers", lit(1))
    )
    resolved_names = (
        name_cnpj_pairs.unionByName(assigned_cnpjs, allowMissingColumns=True)
        .groupBy(_NAME_COLUMN)
        .agg(
            lit(1).alias("names"),
            count("numbers").alias("numbers"),
            F.sum("volume").alias("volume"),
        )
        .join(
            find_connected_components(edges, _NAME_COLUMN, "cnpj_if"),
            _NAME_COLUMN,
            "left",
        )
        .withColumn("entidade", coalesce("least", _NAME_COLUMN))
    )
    totals = {
        "qtd_nomes": (F.sum, "names"),
        "qtd_cnpjs": (F.sum, "numbers"),
        "total_reclamacoes": (F.sum, "volume"),
    }
    entities = with_group_totals(
        resolved_names, ["entidade"], totals, name_cnpj_pairs.count()
    ).select(_NAME_COLUMN, "entidade", *totals)
    return entities.withColumn(
        "total_reclamacoes", col("total_reclamacoes").try_cast("bigint")
    )


def institution_identity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Resolve each institution's reported names to one entity, so its full history can be aggregated."""
    workspace = Workspace(spark, data_dir, warehouse)
    return resolve_entities(workspace.clean(BANK_COMPLAINTS))
