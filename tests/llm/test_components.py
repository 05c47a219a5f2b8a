"""Connected components against a plain search, joined in one task and in rounds."""

import random

import pytest

from tripyard.llm.components import connected_components


@pytest.mark.parametrize("at_once", [0, 1 << 20])
def test_components_of_chains_stars_and_random_edges(spark, at_once):
    rng = random.Random(8)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    edges += [edges[0], (7, 7), (None, 3), (500, None), (-5, 39)]
    rng.shuffle(edges)
    lowest = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}
    for _ in lowest:
        for a, b in edges:
            if a in lowest and b in lowest:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5), at_once).collect()
    assert sorted(map(tuple, got)) == sorted(lowest.items())
    assert connected_components(spark.createDataFrame([], "a long, b long"), at_once).count() == 0
