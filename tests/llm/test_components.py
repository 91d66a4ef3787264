"""Connected components against a search from vertex to vertex."""

import random

from crosspanel.llm.components import connected_components


def _expected(edges):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            vertex = waiting.pop()
            if vertex not in found:
                found[vertex] = start
                waiting.extend(near[vertex])
    return found


def _found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len({r["id"] for r in rows}) == len(rows)
    return {r["id"]: r["component"] for r in rows}


def test_chains_stars_and_random_groups(spark):
    dice = random.Random(5)
    chain = [(k, k + 1) for k in range(100, 180)]
    star = [(999, k) for k in range(1000, 1040)] + [(1999, k) for k in range(1900, 1940)]
    loose = [(dice.randrange(5000, 5080), dice.randrange(5000, 5080)) for _ in range(60)]
    edges = chain + star + loose + [(7, 7), (-3, 4), (4, -3), (4, -3)]
    assert _found(spark, edges) == _expected(edges)


def test_no_edges(spark):
    assert _found(spark, []) == {}
    assert _found(spark, [(1, 1)]) == {}
