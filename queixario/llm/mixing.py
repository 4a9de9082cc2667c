"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size contributes one guaranteed copy of every document, plus a sample
for the remaining 0.4. Each document has an inclusion probability proportional to its importance, and is ranked
by the odds of a uniform draw divided by the odds of that probability. The sample has a fixed size, in the same
units as the target: it is the prefix of the ranking whose total size is closest to the remainder.

To avoid sorting a whole source, sizes are aggregated into rank bins and only the cutoff bin is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from queixario.llm.corpus import unique_column_name
from queixario.operators.joins import join_lookup, join_null_safe
from queixario.storage.scratch import Scratch, materialised

_SOURCE_KEY = ["source"]
_BANDS_PER_DOUBLING = 16


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    size: Column | str = "size",
    importance: Column | str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of `copies` in the mix, along with its `source_size` and `target`.

    `docs` has `doc_id`, `source` and a `size`, such as a word count. `weights` has `source` and `weight`.
    A budget of `total_share` times the total size is allocated to the sources by weight. Each target is capped
    at `max_copies` times the source's size, and the excess is redistributed to the other sources. Each source's
    output is within half a document of its target. `importance` defaults to the size; pass a constant for
    uniform sampling.

    The random draw depends only on the seed, id and size, so results are reproducible and duplicate rows are
    treated identically. A null source is treated as its own source. Sources without a positive weight get no
    copies. A null or negative size or importance is treated as 0, and such documents get only the guaranteed
    copies. Empty input returns no rows. Existing columns with any of the three output names are overwritten.
    """
    if total_share < 0 or max_copies < 1:
        raise ValueError("Expected total_share >= 0 and max_copies >= 1")
    row_col = unique_column_name(docs, "_row")
    plan_col = unique_column_name(docs, "_plan")
    prepared = docs.withColumn(row_col, greatest(size, lit(0)).cast("long"))
    doc_importance = greatest(
        row_col if importance is None else importance, lit(0)
    ).cast("double")
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", row_col), 12) + 0.5
    ) / 2**52
    prepared = prepared.withColumn(
        row_col,
        struct(
            "source",
            col(row_col).alias("size"),
            doc_importance.alias("importance"),
            draw.alias("draw"),
        ),
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_stats = scratch.store(prepared.select(f"{row_col}.*"))
        sources = scratch.store(
            _with_inclusion_scales(
                doc_stats,
                _compute_source_targets(doc_stats, weights, total_share, max_copies),
            )
        )
        sources = materialised(
            join_null_safe(
                sources, _cuts(doc_stats, sources, scratch), _SOURCE_KEY, "left"
            )
        )

    joined = join_lookup(
        prepared, sources.select("source", struct("*").alias(plan_col)), _SOURCE_KEY
    )
    doc, source = col(row_col), col(plan_col)
    is_sampled = (doc["size"] > 0) & (
        _pareto_rank(doc["draw"], doc["importance"], source["scale"]) < source["cut"]
    )
    copies = source["certain"] + when(is_sampled, 1).otherwise(0)
    output_columns = {
        "source_size": source["source_size"],
        "target": source["target"],
        "copies": copies.cast("int"),
    }
    return joined.withColumns(output_columns).drop(row_col, plan_col)


def repeat_rows(
    df: DataFrame, count_col: str = "copies", index_col: str = "copy"
) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a 1-based copy index in `index_col`."""
    return (
        df.filter(col(count_col) > 0)
        .withColumn(index_col, explode(sequence(lit(1), count_col)))
        .drop(count_col)
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the distinct sources, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = get(
        array(*(lit(float(weight)) for weight in weights)), source_index % len(weights)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    weights = (
        weights.groupBy("source")
        .agg(F.max(col("weight").cast("double")).alias("weight"))
        .filter("weight > 0")
    )
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), ceil(sqrt(count("*"))).alias("bins")
    )
    sources = join_null_safe(sources, weights, _SOURCE_KEY, "left").withColumns(
        {
            "room": when(
                col("weight").isNotNull(), max_copies * col("source_size")
            ).otherwise(0),
            "budget": total_share * F.sum("source_size").over(Window.partitionBy()),
        }
    )
    target = least("room", coalesce(col("level") * col("weight"), lit(0.0)))
    sources = _with_water_filling_level(sources, within=[]).select(
        "source", "source_size", "bins", target.alias("target")
    )
    base_copies = floor(coalesce(try_divide("target", "source_size"), lit(0)))
    return sources.withColumns(
        {
            "certain": base_copies,
            "remainder": col("target") - base_copies * col("source_size"),
        }
    )


def _with_inclusion_scales(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the importance-to-probability `scale` that makes the expected sample size equal the remainder."""
    band = floor(_BANDS_PER_DOUBLING * log2("importance"))
    bands = doc_stats.filter("importance > 0 AND size > 0").groupBy("source", band)
    bands = bands.agg(
        F.sum("size").alias("room"),
        F.sum(col("size") * col("importance")).alias("weight"),
    )
    bands = join_null_safe(sources, bands, _SOURCE_KEY, "left").withColumn(
        "budget", col("remainder")
    )
    return (
        _with_water_filling_level(bands, _SOURCE_KEY)
        .select(*sources.columns, col("level").alias("scale"))
        .distinct()
    )


def _with_water_filling_level(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add the water-filling `level` at which `min(room, level * weight)` sums to `budget` in each group.

    Rows reach their capacity (`room`) in order of `room / weight`. Treating any prefix of that order as
    saturated gives a lower bound on the true level, so the true level is the maximum over all prefixes.
    """
    window = Window.partitionBy(*within).orderBy(try_divide("room", "weight"), "weight")
    saturated_capacity = coalesce(
        F.sum("room").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    df = df.withColumns(
        {"full": saturated_capacity, "place": row_number().over(window)}
    )
    unsaturated_weight = F.sum("weight").over(
        Window.partitionBy(*within).orderBy(desc("place"))
    )
    df = df.withColumn(
        "level", try_divide(col("budget") - col("full"), unsaturated_weight)
    )
    return df.withColumn("level", F.max("level").over(Window.partitionBy(*within)))


def _pareto_rank(draw: Column, importance: Column, scale: Column) -> Column:
    """Return the odds ratio `q` as `q / (1 + q)`: 0 if the inclusion probability is 1, and 1 if it is 0."""
    probability = least(coalesce(scale * importance, lit(0.0)), lit(1.0))
    return (
        draw * (1 - probability) / (draw * (1 - probability) + probability * (1 - draw))
    )


def _cuts(doc_stats: DataFrame, sources: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each source's rank cutoff, `cut`. Documents with a smaller rank are sampled."""
    ranked = join_lookup(doc_stats.filter("size > 0"), sources, _SOURCE_KEY)
    ranked = ranked.withColumn(
        "rank", _pareto_rank(col("draw"), col("importance"), col("scale"))
    )
    ranked = ranked.withColumn("bin", floor(col("rank") * col("bins")))

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    bins = ranked.groupBy("source", "remainder", "bin").agg(F.sum("size").alias("size"))
    bins = bins.withColumn(
        "missing", col("remainder") - sum_preceding_sizes("bin")
    ).filter("missing >= 0")
    cutoff_bins = scratch.store(
        bins.groupBy("source").agg(
            F.max("bin").alias("bin"), F.min("missing").alias("missing")
        )
    )

    ranks = join_lookup(ranked, cutoff_bins, ["source", "bin"])
    ranks = ranks.groupBy(
        "source", "missing", "rank", ((col("bin") + 1) / col("bins")).alias("bin_end")
    )
    ranks = ranks.agg(F.sum("size").alias("size"))
    exceeds_target = sum_preceding_sizes("rank") + col("size") / 2 > col("missing")
    ranks = ranks.withColumn(
        "cut", when(exceeds_target, col("rank")).otherwise(least("bin_end", lit(1.0)))
    )
    return ranks.groupBy("source").agg(F.min("cut").alias("cut"))
