"""Connected components against a plain walk over all links."""

from __future__ import annotations

import random

import pytest

from tripkit.llm.components import connected_components


def plain_components(links):
    root = {x: x for link in links for x in link}
    moved = True
    while moved:
        moved = False
        for a, b in links:
            least = min(root[a], root[b])
            moved |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def chain(rng):
    ids = rng.sample(range(-500, 500), 60)
    return list(zip(ids, ids[1:], strict=False))


GRAPHS = {
    "chain": chain,
    "hub": lambda rng: [(500, k) for k in range(100)] + [(k, 1000 + k) for k in range(50)],
    "sparse": lambda rng: [(rng.randrange(150), rng.randrange(150)) for _ in range(90)],
}


@pytest.mark.parametrize("size", [9, 100_000])
@pytest.mark.parametrize("graph", GRAPHS)
def test_every_linked_id_gets_the_smallest_that_it_reaches(spark, graph, size):
    links = [(a, b) for a, b in GRAPHS[graph](random.Random(4)) if a != b]
    given = spark.createDataFrame(links + links[:5] + [(7, None), (3000, 3000)], "a long, b long")
    found = connected_components(given, size=size).collect()
    assert len(found) == len({r["id"] for r in found})
    assert {r["id"]: r["component"] for r in found} == plain_components(links)


def test_few_links_take_few_jobs(spark):
    links = spark.range(1, 400).selectExpr("id AS a", "id - 1 AS b")
    spark.sparkContext.setJobGroup("components", "links of one chain")
    try:
        assert connected_components(links).where("component <> 0").isEmpty()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("components")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 12
