"""Connected components for distributed edge tables and small in-memory edge lists."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from riskframe.llm.tasks import pin
from riskframe.session import max_group_rows


def find_local_roots(
    n_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum vertex ID in each vertex's component. IDs are zero-based."""
    roots = np.arange(n_vertices)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (vertex, root) for each non-isolated vertex; root is its component's minimum ID.

    ``input_edges`` has two bigint columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until only stars remain, which takes about log n iterations even for long chains. To
    handle skew, a hub's larger neighbours are processed with a min aggregation and a join, and are
    never collected. If it has many smaller neighbours, they are split into salted groups, each of
    which keeps one edge to the hub.
    """
    endpoint_cols = input_edges.columns
    oriented = input_edges.select(
        greatest(*endpoint_cols).alias("vertex"), least(*endpoint_cols).alias("other")
    )
    edges = pin(oriented.filter("vertex > other"))
    while True:
        symmetric_edges = edges.union(edges.select("other", "vertex"))
        min_max_aggs = F.min("other").alias("least"), F.max("other").alias("greatest")
        n_smaller = count_if(col("other") < col("vertex")).alias("n_smaller")
        neighbour_stats = pin(
            symmetric_edges.groupBy("vertex").agg(*min_max_aggs, n_smaller)
        )
        roots = neighbour_stats.select("vertex", least("vertex", "least").alias("root"))
        unconverged_agg = count_if(expr("least < vertex AND least < greatest"))
        n_unconverged, max_n_smaller = neighbour_stats.agg(
            unconverged_agg, F.max("n_smaller")
        ).first()
        if not n_unconverged:
            return roots
        large_star_edges = edges.join(roots.toDF("other", "root"), "other").select(
            "vertex", "root"
        )
        n_salts = math.ceil(
            max_n_smaller / max(max_group_rows(input_edges.sparkSession), 2)
        )
        edges = pin(_small_stars(large_star_edges, n_salts))


def _small_stars(edges: DataFrame, n_salts: int) -> DataFrame:
    """Link each vertex and its smaller neighbours (``root``) to their minimum per salted group."""
    partition_cols = [col("vertex")]
    if n_salts > 1:
        # Duplicate edges always get the same salt, so deduplicate before salting.
        edges = edges.distinct()
        partition_cols.append(pmod(xxhash64("root"), lit(n_salts)))
    else:
        edges = edges.repartition("vertex").distinct()
    with_min_root = edges.withColumn(
        "other", F.min("root").over(Window.partitionBy(*partition_cols))
    )
    return with_min_root.selectExpr("if(root = other, vertex, root) AS vertex", "other")
