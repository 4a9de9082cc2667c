"""The four dimension tables and a helper that writes a fact table with the dimensions it references."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, xxhash64

from queixario.functions.periods import QUARTER
from queixario.operators.checks import require_one_match
from queixario.operators.joins import join_lookup
from queixario.session import run_concurrently
from queixario.storage.scratch import cached
from queixario.storage.updates import append_missing
from queixario.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row and one surrogate `key` per combination of its `attributes`."""

    table: str
    key: str
    attributes: Sequence[str]

    def surrogate_key(self) -> Column:
        """Hash the attributes into a key that is stable across runs and needs no sequence or lookup."""
        # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the null flags.
        return xxhash64(*map(isnull, self.attributes), *self.attributes).alias(self.key)

    def extend(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Append new members found in `df`. Existing members are kept, as other facts may reference them."""
        members = (
            df.select(*self.attributes)
            .distinct()
            .select(self.surrogate_key(), *self.attributes)
        )
        append_missing(warehouse, self.table, members, self.attributes)
        return warehouse.read(self.table)


DIM_TIME = Dimension("gold_dim_time", "id_tempo", QUARTER)
DIM_INSTITUTION = Dimension(
    "gold_dim_institution", "id_instituicao", ("nome_instituicao", "tipo_instituicao")
)
DIM_RISK = Dimension("gold_dim_risk", "id_risco", ("classificacao_risco",))
DIM_IRREGULARITY = Dimension(
    "gold_dim_irregularity", "id_irregularidade", ("descricao_irregularidade",)
)


def write_star_schema(
    warehouse: Warehouse,
    table: str,
    flat_df: DataFrame,
    dimensions: Sequence[Dimension],
) -> DataFrame:
    """Write denormalised rows as dimensions and a fact table of keys and measures, and return their join.

    Fails if a foreign key does not match exactly one dimension row, for example after a hash collision.
    """
    attributes = [name for dimension in dimensions for name in dimension.attributes]
    with cached(flat_df) as df:
        fact_rows = df.select(
            *(dimension.surrogate_key() for dimension in dimensions),
            *df.drop(*attributes).columns
        )
        writes = (partial(dimension.extend, warehouse, df) for dimension in dimensions)
        fact_df, *dim_dfs = run_concurrently(
            warehouse.spark, [partial(warehouse.replace, table, fact_rows), *writes]
        )
    dims_by_key = {
        dimension.key: dim_df
        for dimension, dim_df in zip(dimensions, dim_dfs, strict=True)
    }
    run_concurrently(
        warehouse.spark,
        (
            partial(require_one_match, fact_df, dim_df, key)
            for key, dim_df in dims_by_key.items()
        ),
    )
    for key, dim_df in dims_by_key.items():
        fact_df = join_lookup(fact_df, dim_df, [key])
    return fact_df.select(*dims_by_key, *flat_df.columns)
