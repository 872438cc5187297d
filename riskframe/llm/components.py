"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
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

from riskframe.sources.folders import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Self-loops and edges with a null endpoint are ignored. In each iteration a node's smallest neighbour is its
    parent. Parent edges are redirected to the grandparent (pointer jumping) and all other edges to the parents of
    their endpoints, halving long paths until the graph is a star forest. The edge count never grows. High-degree
    nodes only appear in aggregations or in joins of two plain tables, where adaptive execution handles the skew.
    """
    edges_df = checkpoint(_orient_edges(edges_df, *map(col, edges_df.columns)))
    while not _is_star_forest(edges_df):
        parents_df = checkpoint(edges_df.groupBy("high").agg(F.min("low")))
        joined_df = edges_df.join(parents_df.toDF("high", "above_high"), "high").join(
            parents_df.toDF("low", "above_low"), "low", "left"
        )
        new_src = when(col("low") == col("above_high"), col("high")).otherwise(
            col("above_high")
        )
        edges_df = checkpoint(
            _orient_edges(joined_df, new_src, coalesce("above_low", "low"))
        )
    return edges_df.toDF("node", "root").union(edges_df.select("low", "low").distinct())


def _orient_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return edges_df.filter(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").isEmpty()
