"""Connected components against a plain walk over the edges."""

import random

from questlog.llm import components
from questlog.llm.staging import Scratch


def walked(edges):
    near, found = {}, {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_equals_a_walk_over_the_edges(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + chain + [(5, 5), (1, 2), (2, 1), (1, 2)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test"))
    assert {r.node: r.component for r in found.collect()} == walked(edges)
    none = components.connected_components(spark.createDataFrame([], "a long, b long"), Scratch(spark, "test"))
    assert none.count() == 0
