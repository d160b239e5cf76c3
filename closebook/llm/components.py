"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from closebook.plans.joins import skew_join
from closebook.plans.staging import stage_result


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` holds the endpoints of each edge in ``a`` and ``b``. Each step is an aggregation and a join that
    Spark can split, so no single task holds all the neighbours of a node.
    """
    spark = input_edges.sparkSession
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = stage_result(spark, edges.distinct)
    while not _is_star_forest(edges):
        edges = stage_result(spark, partial(_contract_stars, edges))
    return edges.toDF("node", "root")


def _contract_stars(edges: DataFrame) -> DataFrame:
    return _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return (
        skew_join(edges, min_neighbours, ["low"], "left")
        .selectExpr("high", "ifnull(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), ["high"]
    )
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_leaf) AND count(*) > 1 AS inside"))
        .filter("inside")
        .isEmpty()
    )
