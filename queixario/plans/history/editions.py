"""Change detection between consecutive editions of the irregularity catalog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from queixario.functions.numbers import total
from queixario.operators.columns import union_by_name
from queixario.operators.joins import join_lookup
from queixario.plans.silver.tables import (
    BANK_IRREGULARITIES,
    CONSORTIUM_IRREGULARITIES,
    IRREGULARITY_CATALOG,
)
from queixario.storage.scratch import checkpoint_rows
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

_EDITION_KEY = ["tipo_periodo", "ano", "periodo"]
_PREVIOUS_PERIOD_COLUMNS = {"ano": "ano_anterior", "periodo": "periodo_anterior"}


def compute_edition_changes(
    catalog: DataFrame, banks: DataFrame, consortia: DataFrame
) -> DataFrame:
    """Return irregularities added, removed or redefined per edition, with upheld complaints before and after."""
    entry = struct("tipo", "aplicacao").alias("entry")
    entries = catalog.dropna(subset=_EDITION_KEY).select(
        *_EDITION_KEY, "irregularidade", entry
    )
    sector_complaints = (
        df.withColumns(
            {"tipo_periodo": lit(period_type), "periodo": col(period_column)}
        )
        for period_type, period_column, df in (
            ("T", "trimestre", banks),
            ("S", "semestre", consortia),
        )
    )
    irregularities = (
        union_by_name([entries, *sector_complaints])
        .groupBy(*_EDITION_KEY, "irregularidade")
        .agg(
            sort_array(collect_set("entry")).alias("entries"),
            total("qtd_procedentes").alias("upheld"),
        )
    )

    is_later = col("is_later")
    comparisons = (
        join_lookup(irregularities, _build_edition_pairs(entries), _EDITION_KEY)
        .select("irregularidade", "entries", "upheld", inline("comparisons"))
        .groupBy(*_EDITION_KEY, "irregularidade", *_PREVIOUS_PERIOD_COLUMNS.values())
        .agg(
            coalesce(F.max(when(~is_later, col("entries"))), array()).alias("before"),
            coalesce(F.max(when(is_later, col("entries"))), array()).alias("after"),
            F.max(when(~is_later, col("upheld"))).alias("procedentes_anterior"),
            F.max(when(is_later, col("upheld"))).alias("procedentes"),
        )
    )
    change_type = (
        when(size("before") == 0, "incluida")
        .when(size("after") == 0, "retirada")
        .otherwise("alterada")
    )
    return comparisons.filter(col("before") != col("after")).select(
        *_EDITION_KEY,
        "irregularidade",
        change_type.alias("mudanca"),
        *_PREVIOUS_PERIOD_COLUMNS.values(),
        "procedentes_anterior",
        "procedentes"
    )


def irregularity_catalog_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the changes in each catalog edition, since a new definition can explain a spike in complaints."""
    workspace = Workspace(spark, data_dir, warehouse)
    return compute_edition_changes(
        *map(
            workspace.clean,
            (IRREGULARITY_CATALOG, BANK_IRREGULARITIES, CONSORTIUM_IRREGULARITIES),
        )
    )


def _build_edition_pairs(entries: DataFrame) -> DataFrame:
    """Map each edition to the one or two pairs of consecutive editions that include it."""
    edition_window = Window.partitionBy("tipo_periodo").orderBy("ano", "periodo")
    editions = entries.select(*_EDITION_KEY).distinct()
    pairs = editions.withColumns(
        {
            lag_name: lag(name).over(edition_window)
            for name, lag_name in _PREVIOUS_PERIOD_COLUMNS.items()
        }
    ).dropna()
    exploded_pairs = pairs.withColumn("is_later", explode(lit([False, True])))
    is_later = col("is_later")
    period_columns = (
        when(is_later, col(name)).otherwise(col(lag_name)).alias(name)
        for name, lag_name in _PREVIOUS_PERIOD_COLUMNS.items()
    )
    exploded_pairs = exploded_pairs.select(
        "tipo_periodo",
        *period_columns,
        struct(*exploded_pairs.columns).alias("comparison")
    )
    return checkpoint_rows(
        exploded_pairs.groupBy(*_EDITION_KEY).agg(
            collect_list("comparison").alias("comparisons")
        )
    )
