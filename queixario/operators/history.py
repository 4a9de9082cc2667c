"""Version history with validity intervals (SCD Type 2), built from repeated loads of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from queixario.operators.dedup import keep_latest
from queixario.operators.joins import join_null_safe
from queixario.operators.skew import SLICE_COLUMN, RangeSlicing, slice_large_groups
from queixario.sources.lineage import LOADED_AT


def build_version_history(
    df: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row for each run of consecutive loads in which a key's `tracked_cols` are unchanged.

    Adds `versao` (1-based), `valido_de`, `valido_ate` (null for the current version) and `cargas`,
    the number of loads in the run. Hot keys are processed in slices by load time.
    """
    slicing = slice_large_groups(df, key, col(LOADED_AT), df.count())
    loads = keep_latest(df, [*key, LOADED_AT]).select(
        *key, LOADED_AT, struct(*tracked_cols).alias("_figures")
    )
    if slicing is None:
        versions = _collapse_unchanged_loads(loads, key)
    else:
        versions = _merge_runs_across_slices(
            _collapse_unchanged_loads(slicing.assign(loads), [*key, SLICE_COLUMN]),
            slicing,
        )
    return versions.select(
        *key,
        col("versao").cast("int"),
        "_figures.*",
        "valido_de",
        "valido_ate",
        "cargas",
    )


def _collapse_unchanged_loads(loads: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    load_window = Window.partitionBy(*group_cols).orderBy(LOADED_AT)
    version_window = Window.partitionBy(*group_cols).orderBy("versao")
    return (
        loads.withColumn(
            "_opens", ~col("_figures").eqNullSafe(lag("_figures").over(load_window))
        )
        .withColumn("versao", count_if("_opens").over(load_window))
        .groupBy(*group_cols, "versao", "_figures")
        .agg(F.min(LOADED_AT).alias("valido_de"), count("*").alias("cargas"))
        .withColumn("valido_ate", lead("valido_de").over(version_window))
    )


def _merge_runs_across_slices(runs: DataFrame, slicing: RangeSlicing) -> DataFrame:
    """Renumber each key's runs across its slices, merging runs that were split at a slice boundary."""
    key = slicing.within
    slice_window = Window.partitionBy(*key).orderBy(SLICE_COLUMN)
    continues_previous_run = (
        col("_first").eqNullSafe(lag("_last").over(slice_window)).cast("int")
    )
    slice_offsets = (
        join_null_safe(runs, broadcast(slicing.cuts), key, "left_semi")
        .groupBy(*key, SLICE_COLUMN)
        .agg(
            min_by("_figures", "versao").alias("_first"),
            max_by("_figures", "versao").alias("_last"),
            F.max("versao").alias("_runs"),
            F.min("valido_de").alias("_start"),
        )
        .withColumn("_opened", col("_runs") - continues_previous_run)
        .select(
            *key,
            SLICE_COLUMN,
            (F.sum("_opened").over(slice_window) - col("_runs")).alias("_shift"),
            lead("_start").over(slice_window).alias("_next_start"),
        )
    )
    return (
        join_null_safe(runs, broadcast(slice_offsets), [*key, SLICE_COLUMN], "left")
        .groupBy(
            *key, (col("versao") + zeroifnull("_shift")).alias("versao"), "_figures"
        )
        .agg(
            F.min("valido_de").alias("valido_de"),
            max_by(coalesce("valido_ate", "_next_start"), SLICE_COLUMN).alias(
                "valido_ate"
            ),
            F.sum("cargas").alias("cargas"),
        )
    )
