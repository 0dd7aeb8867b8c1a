"""Distributed building blocks: dense global positions and the large-side path of size-checked broadcasts."""

import contextlib
import io
import random

import pytest
from pyspark.sql import functions as F
from minekit.operators.ranking import global_positions


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_global_positions_match_a_sort(spark, partitions):
    rng = random.Random(5)
    # Made-up keys with many ties on the first column.
    rows = [(rng.choice("abcde"), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i long").repartition(4)
    got = {r["i"]: r["seq"] for r in global_positions(df, [F.col("k"), F.col("i")], partitions=partitions).collect()}
    want = {i: pos + 1 for pos, (_, i) in enumerate(sorted(rows))}
    assert got == want


def test_larger_tables_get_more_tasks(spark, tmp_path):
    from minekit.sources.corpus import corpus_lines

    path = str(tmp_path / "lines")
    spark.range(2000).selectExpr("id AS line_id", "repeat(uuid(), 20) AS text").repartition(12).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    counts = []
    try:
        for size in ("128m", "20k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            counts.append(corpus_lines(spark.read.parquet(path), ["line_id", "text"]).rdd.getNumPartitions())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert counts[1] > counts[0] >= 8
