"""The whole pipeline on a table with nulls, repeated rows and repeated keys."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_on_odd_rows(spark, odd):
    docs = spark.read.parquet(odd + "/documents.parquet")
    seen = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, odd).checkpoint()
        seen.append(docs.count())
        if stage is not corpus_pipeline.encode_pieces:
            assert docs.schema.fieldNames() == before.schema.fieldNames()
            assert docs.where(F.char_length("text") != F.col("n_chars")).count() == 0
    assert seen == sorted(seen, reverse=True) and seen[-1] > 0.5 * seen[0]
    assert docs.where("not exact").count() == 0
    assert docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").count() == 0


def test_run_on_an_empty_table(spark, odd, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stages_keep_columns_whatever_their_names(spark, odd):
    names = ["row", "frequent", "repeats", "judged", "packed", "id", "block"]
    docs = spark.read.parquet(odd + "/documents.parquet").select("*", *[F.concat(F.lit(f"{n} "), F.col("doc_id").cast("string")).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
    assert docs.columns[-len(names) :] == names
    assert docs.count() > 0
    for name in names:
        assert docs.where(~F.col(name).eqNullSafe(F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")))).count() == 0
