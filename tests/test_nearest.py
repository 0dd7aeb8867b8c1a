"""Ranks of all sources, and ranks after graph changes, against exact runs."""

import pytest
from pyspark.sql import functions as F

from minekit.operators import ppr, ppr_changes
from minekit.plans import graph
from minekit.sources.adjacency import read_graph
from test_structure import star, written

LEAKS = ["0 1 2 2 9", "1", "2 2 0", "3 0 1", "4 3 8 9"]


def exact(spark, folder, sources):
    ids = spark.createDataFrame([(s,) for s in sources], "source bigint")
    return {(r.source, r.node): r["rank"] for r in ppr.multi_source_ppr(read_graph(spark, folder), ids, 10).collect()}


@pytest.mark.parametrize("make", [star, lambda: LEAKS, None])
def test_ranks_of_all_sources_keep_their_precision(spark, odd, make):
    folder = written(spark, make()) if make else odd
    nodes = [r.node for r in read_graph(spark, folder).select("node").collect()]
    sources = sorted(nodes)[:16] + sorted(nodes)[-4:]
    want = exact(spark, folder, sources)
    top = graph.ppr_nearest_peers(spark, folder)
    assert top.select("source").distinct().count() == len(nodes)
    got = {}
    for r in top.where(F.col("source").isin(sources)).collect():
        got.setdefault(r.source, []).append((r.rank_pos, r.node, r.rank_estimate))
    for source in set(sources):
        rows = sorted(got[source])
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert [(-r[2], r[1]) for r in rows] == sorted((-r[2], r[1]) for r in rows)
        for _, node, rank in rows:
            assert want[source, node] - 0.005 <= rank <= want[source, node] + 1e-9
        left_out = max((v for (s, n), v in want.items() if s == source and n not in {r[1] for r in rows}), default=0)
        assert left_out <= (min(want[source, r[1]] for r in rows) + 0.01 if len(rows) == 10 else 0.005)


@pytest.mark.parametrize("iterations", [1, 3, 6])
def test_ranks_follow_graph_changes(spark, odd, tmp_path, iterations):
    whole = read_graph(spark, odd)
    old = whole.where("node % 7 != 5")
    # Some nodes leave, some join, and some lose their last neighbour.
    fewer = F.when(F.col("node") % 7 == 2, F.slice("neighbors", F.lit(1), F.greatest(F.size("neighbors") - 1, F.lit(0)))).otherwise(F.col("neighbors"))
    new = whole.where("node % 7 != 6").select("node", fewer.alias("neighbors")).withColumn("degree", F.size("neighbors"))
    ppr_changes.store_ranks(old, 0, str(tmp_path), iterations)
    got = ppr_changes.ranks_after_changes(spark, str(tmp_path), new, ppr_changes.changed_nodes(old, new), 0, iterations).collect()
    before, after = ({r.node: r["rank"] for r in ppr.ppr_ranks(g, 0, iterations).collect()} for g in (old, new))
    assert {r.node for r in got} == before.keys() | after.keys()
    for r in got:
        assert abs(r.old_rank - before.get(r.node, 0)) < 1e-12 and abs(r.new_rank - after.get(r.node, 0)) < 1e-12
        assert (r.old_rank > 0, r.new_rank > 0) == (r.node in before, r.node in after)


def test_unchanged_graphs_need_no_corrections(spark, sf001, tmp_path):
    same = read_graph(spark, sf001)
    assert ppr_changes.changed_nodes(same, same).count() == 0
    with pytest.raises(ValueError):
        ppr_changes.ranks_after_changes(spark, str(tmp_path), same.where("node != 0"), ppr_changes.changed_nodes(same, same), 0)
