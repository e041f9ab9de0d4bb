"""Components stay whole when edges come out differently each time they are worked out."""

import random

import pandas as pd

from hopper.llm.components import connected_components


def test_edges_that_change_between_evaluations(spark, scratch):
    def tree(batches):
        for pdf in batches:
            nodes = list(range(1, 200))
            rng = random.SystemRandom()
            rng.shuffle(nodes)
            joined = [0]
            for node in nodes:
                a, b = rng.sample([node, rng.choice(joined)], 2)
                yield pd.DataFrame({"a": [a], "b": [b]})
                joined.append(node)

    edges = spark.range(1, numPartitions=1).mapInPandas(tree, "a long, b long")
    found = connected_components(edges, scratch + "/c").collect()
    assert {(r.node, r.component) for r in found} == {(n, 0) for n in range(200)}


def test_single_nodes_and_no_edges(spark, scratch):
    edges = spark.createDataFrame([(5, 5), (2, 3), (3, 2)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges, scratch + "/a").collect())) == [(2, 2), (3, 2), (5, 5)]
    assert connected_components(edges.limit(0), scratch + "/b").count() == 0


def test_shapes_give_the_smallest_node_and_settled_edges_are_not_read_again(spark, scratch):
    path = [(n, n + 1) for n in range(100, 140)]
    star = [(299, n) for n in range(200, 299)]
    dense = [(a, b) for a in range(300, 340) for b in range(a, 340)]
    edges = spark.createDataFrame([*path, *star, *dense], "a long, b long")
    found = connected_components(edges, scratch + "/d").collect()
    assert {(r.node, r.component) for r in found} == {(n, n // 100 * 100) for n in [*range(100, 141), *range(200, 300), *range(300, 340)]}
    assert spark.read.parquet(scratch + "/d/edges1").where("a >= 300").count() == 0
