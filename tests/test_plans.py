"""Physical plan checks: filters and columns reach the scan, Python stays out of the SQL jobs,
and no cross product appears beyond one-row sides."""

import contextlib
import io

from pyspark.sql import functions as F

from minekit.operators import ppr
from minekit.plans import spam
from minekit.sources.adjacency import read_graph
from minekit.sources.corpus import read_corpus
from minekit.operators import text as ops

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapCoGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_collection_filter_reaches_the_scan(spark, sf001):
    lines = spam._trainable(spam.training_lines(spark, sf001), "feed_a").select("line_id", "y", "features")
    text = plan(lines)
    assert "EqualTo(collection,feed_a)" in text


def test_corpus_statistics_read_only_text(spark, sf001):
    text = plan(ops.pmi(read_corpus(spark, sf001), 50))
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("speaker" not in s and "play_id" not in s for s in read_schemas)


def test_pmi_runs_without_python(spark, sf001):
    text = plan(ops.pmi(read_corpus(spark, sf001), 50))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text


def test_ppr_step_runs_without_python_and_keeps_adjacency_in_place(spark, sf001):
    graph = ppr.prepare_graph(read_graph(spark, sf001))
    step = ppr.ppr_step(ppr.start_vector(graph, 0), graph, 0, 0.5)
    text = plan(step)
    assert not any(node in text for node in PYTHON_NODES)
    assert "HashAggregate" in text


def test_pair_generation_uses_a_fixed_spread(spark, sf001):
    pairs = ops.unordered_pairs(ops.line_token_sets(read_corpus(spark, sf001)))
    text = plan(pairs)
    assert "REPARTITION_BY_NUM" in text
