"""Connected components by joining each node to its smallest neighbour, then the groups likewise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    In each pass every node with a smaller neighbour joins the smallest one's
    group. Groups then take the place of their nodes, and edges within a group
    drop out, so a large component's edges are read in full only once. Two
    passes at least halve the nodes left. Tables are written below ``folder``
    after each pass, which cuts the lineage.
    """
    spark = edges.sparkSession
    left = _write(edges.select(*_ascending("a", "b")).distinct(), f"{folder}/edges0", F.col("a") < F.col("b"))
    nodes = spark.read.parquet(f"{folder}/edges0").select(F.explode(F.array("a", "b")).alias("node")).distinct()
    nodes.select("node", F.col("node").alias("component")).write.parquet(f"{folder}/labels0")
    step = 0
    while left:
        between = spark.read.parquet(f"{folder}/edges{step}").where("a < b")
        labels = spark.read.parquet(f"{folder}/labels{step}")
        roots = _roots(between, f"{folder}/roots{step}")
        step += 1
        moved = _moved(_moved(between, "a", roots), "b", roots)
        left = _write(moved.where("a <> b").select(*_ascending("a", "b")).distinct(), f"{folder}/edges{step}", F.lit(True))
        _moved(labels, "component", roots).select("node", "component").write.parquet(f"{folder}/labels{step}")
    return spark.read.parquet(f"{folder}/labels{step}")


def _ascending(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _write(rows: DataFrame, path: str, counted) -> int:
    """Write the rows; returns how many meet the condition."""
    seen = Observation()
    rows.observe(seen, F.count_if(counted).alias("n")).write.parquet(path)
    return int(seen.get["n"])


def _roots(edges: DataFrame, folder: str) -> DataFrame:
    """(node, root) for nodes with a smaller neighbour: where the way from smallest to smallest neighbour ends."""
    spark = edges.sparkSession
    edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")).write.parquet(f"{folder}/0")
    step, going = 0, True
    while going:
        # Each pass doubles the part of the way that is known.
        known = spark.read.parquet(f"{folder}/{step}").select("node", "root")
        further = known.select(F.col("node").alias("root"), F.col("root").alias("further"))
        step += 1
        longer = known.join(further, "root", "left").select("node", F.coalesce("further", "root").alias("root"), "further")
        going = _write(longer, f"{folder}/{step}", F.col("further").isNotNull())
    return spark.read.parquet(f"{folder}/{step}").select("node", "root")


def _moved(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """The rows with each node in ``column`` replaced by its root."""
    found = rows.join(roots.select(F.col("node").alias(column), "root"), column, "left")
    return found.withColumn(column, F.coalesce("root", column)).drop("root")
