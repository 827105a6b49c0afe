"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_run_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour.

    The smallest neighbour comes from an aggregate and a join back, never from a list of
    neighbours, so a node with a large share of all edges needs no more memory than others.
    """
    both = edges if not larger else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = both.join(least, "a")
    if larger:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, both long).

    component is the smallest node reachable, so a component's own smallest node maps to
    itself. Alternating large-star and small-star steps shrink every component to a star in
    a number of steps that grows with the logarithm of its size. Each pair of steps is
    written to the shared work folder. No edges give no rows.
    """
    spark = edges.sparkSession
    root = new_run_dir(spark, "components")
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        current.write.parquet(f"{root}/{step}")
        current = spark.read.schema("a long, b long").parquet(f"{root}/{step}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        current = _stars(_stars(current, larger=True), larger=False)
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b").distinct()))
