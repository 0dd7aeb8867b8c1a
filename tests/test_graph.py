"""Graph parsing, degrees and personalized PageRank on worked graphs and dirty tables."""

import math

import pytest

from minekit.plans import graph
from oracle import assert_same
from tables import data_dir

CLOSED = ["0 1 2", "1 2", "2 0 3", "3", "4 0"]
LEAKING = ["0 1 1 0 9", "1"]


def adjacency(lines):
    return [(i + 1, line) for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def closed(spark):
    return data_dir(spark, peer_adjacency=adjacency(CLOSED))


@pytest.fixture(scope="module")
def leaking(spark):
    return data_dir(spark, peer_adjacency=adjacency(LEAKING))


def test_parse_dirty_lines(spark):
    # Made-up adjacency lines, deliberately malformed in places.
    lines = ["5\t6  7 ", "  ", "5 6 7", "8 n/a", "9 99999999999999999999", "5 8", "10", "17x 1", "007 5"]
    folder = data_dir(spark, peer_adjacency=adjacency(lines))
    got = {r["node"]: (r["neighbors"], r["degree"]) for r in graph.read_adjacency(spark, folder).collect()}
    assert got == {5: ([6, 7, 8], 3), 10: ([], 0), 7: ([5], 1)}
    summary = graph.graph_summary(spark, folder).first()
    assert summary["malformed_lines"] == 3 and summary["nodes"] == 3 and summary["edges"] == 4


def test_closed_graph_degrees(spark, closed):
    assert tuple(graph.graph_size(spark, closed).first()) == (5, 6)
    out = {r["degree"]: r["node_count"] for r in graph.out_degree_histogram(spark, closed).collect()}
    assert out == {0: 1, 1: 2, 2: 2}
    inn = {r["degree"]: r["node_count"] for r in graph.in_degree_histogram(spark, closed).collect()}
    assert inn == {1: 2, 2: 2}
    leaks = {(r["node"], r["kind"], r["in_degree"]) for r in graph.graph_leak_report(spark, closed).collect()}
    assert leaks == {(3, "dangling", 1)}


def test_histogram_laws(spark, sf001):
    nodes, edges = graph.graph_size(spark, sf001).first()
    out = graph.out_degree_histogram(spark, sf001).collect()
    inn = graph.in_degree_histogram(spark, sf001).collect()
    assert sum(r["node_count"] for r in out) == nodes
    assert sum(r["degree"] * r["node_count"] for r in out) == edges
    assert sum(r["degree"] * r["node_count"] for r in inn) == edges


@pytest.mark.parametrize(
    "iterations, expected",
    [
        (0, {0: 1.0}),
        (1, {0: 0.5, 1: 0.25, 2: 0.25}),
        (2, {0: 0.5625, 1: 0.125, 2: 0.25, 3: 0.0625}),
        (3, {0: 0.59375, 1: 0.140625, 2: 0.203125, 3: 0.0625}),
    ],
)
def test_closed_graph_ppr(spark, closed, iterations, expected):
    got = {r["node"]: r["rank"] for r in graph.ppr_ranks(spark, closed, 0, iterations, 0.5).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], v, abs_tol=1e-15) for k, v in expected.items())


def test_closed_graph_converges_after_three(spark, closed):
    rows = graph.ppr_converged(spark, closed).collect()
    assert {r["iterations"] for r in rows} == {3}
    assert [r["node"] for r in sorted(rows, key=lambda r: r["rank_pos"])] == [0, 2, 1, 3]
    assert math.isclose(graph.rank_delta(spark, closed).first()["delta"], 0.046875)


def test_sweep_matches_replay(spark, closed):
    edges = {int(line.split()[0]): [int(x) for x in line.split()[1:]] for line in CLOSED}
    want = {}
    for jump in (0.15, 0.5):
        rank, change, iterations = {0: 1.0}, 1.0, 0
        while change >= 0.5 / len(edges):
            new = {}
            for node, r in rank.items():
                out = edges[node]
                new[0] = new.get(0, 0.0) + (r * jump if out else r)
                for target in out:
                    new[target] = new.get(target, 0.0) + r * (1 - jump) / len(out)
            change = max(abs(new.get(k, 0.0) - rank.get(k, 0.0)) for k in new.keys() | rank.keys())
            rank, iterations = new, iterations + 1
        want |= {(jump, node): (r, iterations) for node, r in rank.items()}
    got = {(r["jump_factor"], r["node"]): (r["rank"], r["iterations"]) for r in graph.ppr_converged_sweep(spark, closed).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k][0], r, abs_tol=1e-12) and got[k][1] == n for k, (r, n) in want.items())


def test_leaking_graph_loses_mass(spark, leaking):
    expected = {
        1: {0: 0.625, 1: 0.25, 9: 0.125},
        2: {0: 0.640625, 1: 0.15625, 9: 0.078125},
        3: {0: 0.556640625, 1: 0.16015625, 9: 0.080078125},
    }
    for i, want in expected.items():
        got = {r["node"]: r["rank"] for r in graph.ppr_ranks(spark, leaking, 0, i, 0.5).collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[k], v, abs_tol=1e-15) for k, v in want.items())
    mass = {r["iteration"]: r["total_mass"] for r in graph.ppr_mass_by_iteration(spark, leaking, iterations=3).collect()}
    assert [round(mass[i], 9) for i in range(4)] == [1.0, 1.0, 0.875, 0.796875]


def test_unknown_source_is_an_error(spark, closed):
    with pytest.raises(ValueError):
        graph.ppr_ranks(spark, closed, 77, 3, 0.5)


def test_mass_is_kept_without_missing_targets(spark, closed):
    rows = graph.ppr_mass_by_iteration(spark, closed).collect()
    assert all(math.isclose(r["total_mass"], 1.0, rel_tol=1e-12) for r in rows)


def test_resumable_matches_one_run(spark, sf001, scratch):
    out = scratch + "/resume-test"
    with pytest.raises(graph.JobInterrupted):
        graph.ppr_converged_resumable(spark, sf001, out_dir=out, stop_after=2)
    with pytest.raises(graph.JobInterrupted):
        graph.ppr_converged_resumable(spark, sf001, out_dir=out, stop_after=1)
    resumed = {r["node"]: (r["rank"], r["iterations"]) for r in graph.ppr_converged_resumable(spark, sf001, out_dir=out).collect()}
    fresh = {r["node"]: (r["rank"], r["iterations"]) for r in graph.ppr_converged_resumable(spark, sf001, out_dir=scratch + "/fresh").collect()}
    assert resumed.keys() == fresh.keys()
    assert all(math.isclose(resumed[k][0], fresh[k][0], abs_tol=1e-15) and resumed[k][1] == fresh[k][1] for k in fresh)


def test_multi_source_equals_single_runs(spark, sf001):
    multi = graph.ppr_multi_source(spark, sf001, sources=[0, 3]).collect()
    for s in (0, 3):
        single = graph.ppr_top(spark, sf001, source=s).collect()
        mine = sorted((r for r in multi if r["source"] == s), key=lambda r: r["rank_pos"])
        assert [r["node"] for r in mine] == [r["node"] for r in sorted(single, key=lambda r: r["rank_pos"])]


def test_approx_is_close(spark, sf001):
    exact = {r["node"]: r["rank"] for r in graph.ppr_converged(spark, sf001).collect()}
    approx = {r["node"]: r["rank"] for r in graph.ppr_approx(spark, sf001, epsilon=1e-6).collect()}
    assert set(exact) == set(approx)
    assert all(abs(exact[k] - approx[k]) < 1e-4 for k in exact)


def test_degree_quantiles(spark, sf001):
    rows = {(r["direction"], r["q"]): r["degree"] for r in graph.degree_quantiles_approx(spark, sf001).collect()}
    outs = sorted(r["out_degree"] for r in graph.out_degrees(spark, sf001).collect())
    ins = sorted(r["in_degree"] for r in graph.in_degrees(spark, sf001).collect())
    for direction, values in (("out", outs), ("in", ins)):
        n = len(values)
        assert rows[(direction, 1.0)] == values[-1]
        for q in (0.5, 0.9, 0.99):
            d = rows[(direction, q)]
            lo = sum(1 for v in values if v < d)
            hi = sum(1 for v in values if v <= d)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize(
    "job, sql",
    [
        ("read_adjacency", "READ_ADJACENCY_SQL"),
        ("graph_size", "GRAPH_SIZE_SQL"),
        ("graph_summary", "GRAPH_SUMMARY_SQL"),
        ("out_degrees", "OUT_DEGREES_SQL"),
        ("in_degrees", "IN_DEGREES_SQL"),
        ("out_degree_histogram", "OUT_DEGREE_HISTOGRAM_SQL"),
        ("in_degree_histogram", "IN_DEGREE_HISTOGRAM_SQL"),
        ("node_degrees", "NODE_DEGREES_SQL"),
        ("top_in_degree_nodes", "TOP_IN_DEGREE_NODES_SQL"),
        ("graph_leak_report", "GRAPH_LEAK_REPORT_SQL"),
        ("ppr_ranks", "PPR_RANKS_SQL"),
        ("ppr_top", "PPR_TOP_SQL"),
        ("rank_delta", "RANK_DELTA_SQL"),
        ("ppr_converged", "PPR_CONVERGED_SQL"),
        ("ppr_mass_by_iteration", "PPR_MASS_BY_ITERATION_SQL"),
        ("ppr_multi_source", "PPR_MULTI_SOURCE_SQL"),
    ],
)
def test_oracles_on_dirty_tables(spark, odd, job, sql):
    assert_same(getattr(graph, job)(spark, odd), odd, getattr(graph, sql))
