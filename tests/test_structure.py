"""Triangles, components and reach of graphs, against plain versions in Python."""

import random
from itertools import combinations

import pytest

from minekit.operators import ppr
from minekit.plans import graph
from minekit.sources.adjacency import edges, read_graph
from oracle import assert_same
from tables import data_dir


def written(spark, lines):
    return data_dir(spark, peer_adjacency=[(i, line) for i, line in enumerate(lines)])


def star():
    """A hub with 3,000 neighbours, some of which know each other; they point at it and it at them."""
    return ["0 " + " ".join(map(str, range(1, 3001)))] + [f"{i} 0 {i + 1}" for i in range(1, 3000, 3)]


def chain():
    ids = list(range(700))
    random.Random(1).shuffle(ids)
    return [f"{a} {b}" if i % 2 else f"{b} {a}" for i, (a, b) in enumerate(zip(ids, ids[1:]))] + ["1000", "1001 1001", "1002 1003 1003"]


def scattered():
    rng = random.Random(2)
    return [f"{i} " + " ".join(str(rng.randrange(900)) for _ in range(rng.choice([0, 1, 2, 3]))) for i in range(600)]


GRAPHS = {"star": star, "chain": chain, "scattered": scattered}


@pytest.fixture(scope="module", params=[*GRAPHS, "dirty"])
def folder(request, spark, odd):
    return odd if request.param == "dirty" else written(spark, GRAPHS[request.param]())


def plain(spark, folder):
    nodes = {r.node for r in read_graph(spark, folder).collect()}
    links = {tuple(r) for r in edges(read_graph(spark, folder)).distinct().collect()}
    return nodes, links, nodes | {v for _, v in links}


def test_triangles(spark, folder):
    _, links, ids = plain(spark, folder)
    near = {i: set() for i in ids}
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want = {}
    for i in ids:
        t = sum(len(near[i] & near[j]) for j in near[i]) // 2
        k = len(near[i])
        want[i] = (k, t, 2 * t / (k * (k - 1)) if k > 1 else None)
    got = graph.peer_triangles(spark, folder).collect()
    assert len(got) == len(ids)
    assert {r.node: tuple(r)[1:] for r in got} == want


def test_triangles_as_sql(spark, sf001):
    assert_same(graph.peer_triangles(spark, sf001), sf001, graph.PEER_TRIANGLES_SQL)


def test_components(spark, folder):
    _, links, ids = plain(spark, folder)
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    size = {}
    for i in ids:
        size[root(i)] = size.get(root(i), 0) + 1
    got = graph.peer_components(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted((i, root(i), size[root(i)]) for i in ids)


def test_reach_is_estimated_within_five_percent(spark, folder):
    nodes, links, ids = plain(spark, folder)
    number = {v: i for i, v in enumerate(ids)}
    ahead = {}
    for a, b in links:
        ahead.setdefault(a, []).append(b)
    reach = {v: 1 << number[v] for v in ids}
    got = {r.hops: r.reached_pairs_estimate for r in graph.peer_reach_by_hops(spark, folder).collect()}
    assert sorted(got) == list(range(8)) and got[0] == len(nodes)
    for hop in range(8):
        if hop:
            now = dict(reach)
            for a, others in ahead.items():
                for b in others:
                    now[a] |= reach[b]
            reach = now
        assert got[hop] == pytest.approx(sum(reach[v].bit_count() for v in nodes), rel=0.05)


def test_one_triangle_per_three_ids(spark):
    lines = [f"{a} {b}" for a, b in combinations(range(6), 2)]
    got = {tuple(r)[1:] for r in graph.peer_triangles(spark, written(spark, lines)).collect()}
    assert got == {(5, 10, 1.0)}


def test_sources_converge_each_on_its_own(spark, sf001):
    together = graph.ppr_converged_multi_source(spark, sf001, sources=[0, 3, 7, 10**9]).collect()
    assert {r.source for r in together} == {0, 3, 7}
    for source in (0, 3, 7):
        alone = [tuple(r) for r in graph.ppr_converged(spark, sf001, source).collect()]
        mine = sorted(tuple(r)[1:] for r in together if r.source == source)
        assert [(r[0], r[1], r[3]) for r in mine] == [(r[0], r[1], r[3]) for r in sorted(alone)]
        assert [r[2] for r in mine] == pytest.approx([r[2] for r in sorted(alone)], abs=1e-14)


def test_ranks_that_differ_in_a_late_digit_are_no_ties(spark):
    ranks = spark.createDataFrame([(1, 0.12345678901), (2, 0.12345678902), (3, 0.5), (4, 0.5 + 1e-15)], "node bigint, rank double")
    assert [r.node for r in ppr.top_ranks(ranks).collect()] == [3, 4, 2, 1]
