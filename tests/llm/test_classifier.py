"""Held-out accuracy on the labelled documents, and odd rows."""

import os

from minekit.llm import classifier
from pyspark.sql import functions as F


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = classifier.document_quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    auc = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    right = sum(r.predicted == r.quality for r in rows) / len(rows)
    assert len(rows) > 1000 and auc > 0.97 and right > 0.95, (auc, right)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "c"), (1, "", "c"), (None, "good text", "c"), (3, "x " * 9000, "c"), (4, "bad !! bad", "c"), (5, "good", "c")], "doc_id long, text string, id string")
    labels = spark.createDataFrame([(5, 1), (4, 0), (4, 0), (None, 1), (3, None)], "doc_id long, quality int")
    rows = classifier.score(docs, classifier.fit(docs, labels)).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    assert classifier.score(docs.limit(0), classifier.fit(docs, labels.limit(0))).collect() == []


def test_held_out_ids_are_never_trained_on(spark):
    ids = spark.range(300).withColumnRenamed("id", "doc_id")
    docs = ids.select("doc_id", F.lit("bad").alias("text"))
    only = ids.where(classifier.held_out(F.col("doc_id"))).select("doc_id", F.lit(0).alias("quality"))
    assert not classifier.fit(docs, only).any()
