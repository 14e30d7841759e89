"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The iteration count is logarithmic in the longest path, the edge count never grows, and a node's neighbours are
only ever aggregated to their minimum, so neither long paths nor high-degree nodes become a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tradeloom.folders import ScratchFolder
from tradeloom.operators.joins import skew_join
from tradeloom.workspace import materialize, new_scratch_folder


def connected_components(
    edge_list: DataFrame, output_folder: ScratchFolder | None = None
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    ).where("node > root")
    with new_scratch_folder(edge_list.sparkSession) as scratch:
        edges = materialize(edges.distinct(), scratch)
        while not _is_star_forest(edges):
            edges = materialize(_small_star(edges), scratch)
            edges = materialize(_large_star(edges).distinct(), scratch)
        return materialize(edges, output_folder)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        skew_join(edges, _find_min_neighbours(edges), "node")
        .select(relinked_node, "least")
        .toDF("node", "root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_join(edges, min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("edges")
    )
    return degrees.where("hangs = 1 AND edges > 1").isEmpty()
