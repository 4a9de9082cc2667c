"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each iteration roughly
halves the length of a path and never adds edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
)

from queixario.operators.skew import with_group_totals
from queixario.storage.scratch import Scratch, materialised


def find_connected_components(
    links: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Find the components formed by nodes that share a `link_col` value, directly or transitively.

    `links` is a stored table of distinct non-null (`node_col`, `link_col`) pairs. Returns (`node_col`, `least`)
    for every node that is connected to a smaller one, where `least` is the minimum node of its component.
    """
    link_count = links.count()
    # Link nodes that share a value to their minimum rather than pairwise.
    links_with_min = with_group_totals(
        links.select(node_col, link_col),
        [link_col],
        {"low": (F.min, node_col)},
        link_count,
    )
    edges = (
        links_with_min.filter(col(node_col) != col("low"))
        .select(col(node_col).alias("high"), "low")
        .distinct()
    )
    with Scratch(links.sparkSession) as scratch:
        # A checkpoint would keep the size estimate, which every join squares until query planning stalls.
        edges = scratch.store(edges)
        while not _is_star_forest(edges):
            previous_edges, edges = edges, scratch.store(
                _small_star(_large_star(edges, link_count), link_count)
            )
            scratch.release(previous_edges)
        return materialised(
            edges.select(col("high").alias(node_col), col("low").alias("least"))
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = array(
        *(
            struct(col(end).alias("end"), lit(end == "high").alias("leaf"))
            for end in ("high", "low")
        )
    )
    nodes = edges.select(inline(endpoints)).groupBy("end")
    nodes = nodes.agg(bool_or("leaf").alias("leaf"), count("*").alias("edges"))
    return nodes.filter("leaf AND edges > 1").count() == 0


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Link the larger neighbours of each node to the minimum of that node and its neighbours."""
    directions = (("high", "low"), ("low", "high"))
    directed_edges = array(
        *(
            struct(col(src).alias("centre"), col(dst).alias("high"))
            for src, dst in directions
        )
    )
    neighbours = with_group_totals(
        edges.select(inline(directed_edges)),
        ["centre"],
        {"nearest": (F.min, "high")},
        2 * max_edges,
    )
    return neighbours.filter(col("high") > col("centre")).select(
        "high", least("centre", "nearest").alias("low")
    )


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum."""
    neighbours = with_group_totals(
        edges, ["high"], {"nearest": (F.min, "low")}, max_edges
    )
    is_min_neighbour = col("low") == col("nearest")
    return neighbours.select(
        when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
        col("nearest").alias("low"),
    ).distinct()
