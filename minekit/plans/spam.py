"""Spam jobs: train logistic-regression weights by ordered SGD, score, classify and evaluate.

Tables: ``spam_train`` (line_id, collection, line), ``spam_test`` (line_id,
line) and ``model_lines`` (part_file, line) holding a saved text model. Models
and predictions are written as Python tuple-literal text folders that the
readers load back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.operators import evaluation, joint, linear, sgd
from minekit.operators.ranking import global_positions
from minekit.runtime import content_tag, cut_lineage, job_dir, one_row, read_table, try_read_parquet
from minekit.sources.instances import parse_instances, quarantined_instances
from minekit.sources.model_text import (
    model_from_lines,
    model_lines,
    prediction_lines,
    unparsable_model_lines,
    write_model_text,
    write_predictions_text,
)

COLLECTION = "feed_a"
SEED = 1
SHARDS = 4
SWEPT_SHARDS = (1, 2, 4, 8, 16)


class JobInterrupted(RuntimeError):
    """Raised when a restartable job is told to stop early; committed progress stays."""


def training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_instances(read_table(spark, data_dir, "spam_train"))


def test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_instances(read_table(spark, data_dir, "spam_test"))


def saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_from_lines(read_table(spark, data_dir, "model_lines"))


def _trainable(lines: DataFrame, collection: str | None = COLLECTION) -> DataFrame:
    picked = lines if collection is None else lines.filter(F.col("collection") == collection)
    return picked.filter(F.col("usable"))


def train_model(lines: DataFrame, delta: float = sgd.DELTA, start: DataFrame | None = None,
                budget: int = sgd.OCCURRENCE_BUDGET) -> DataFrame:
    """feature, weight after one pass over ``lines`` in line_id order (one sequence)."""
    inst = lines.select(F.lit("all").alias("seq"), "line_id", "y", "features")
    begin = None if start is None else start.select(F.lit("all").alias("seq"), "feature", "weight")
    weights = sgd.train_sequences(inst, "seq", ["line_id"], delta, begin, budget)
    return weights.select("feature", "weight")


def read_instances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """line_id, collection, doc_id, label, features, usable; unusable lines go to a quarantine table."""
    raw = read_table(spark, data_dir, "spam_train")
    quarantined_instances(raw).write.mode("overwrite").parquet(
        job_dir(spark, "read_instances", data_dir, out_dir) + "/quarantine"
    )
    return parse_instances(raw).select("line_id", "collection", "doc_id", "label", "features", "usable")


def read_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """feature, weight from every part file; unparsable lines go to a quarantine table."""
    raw = read_table(spark, data_dir, "model_lines")
    unparsable_model_lines(raw).write.mode("overwrite").parquet(
        job_dir(spark, "read_model", data_dir, out_dir) + "/quarantine"
    )
    return model_from_lines(raw)


def spam_train_model(spark: SparkSession, data_dir: str, collection: str = COLLECTION,
                     delta: float = sgd.DELTA, out_dir: str | None = None) -> DataFrame:
    """feature, weight trained on one collection; the text model folder is replaced.

    Lines without doc_id and label are written to ``skipped``, their number to ``skipped_count``.
    """
    raw = read_table(spark, data_dir, "spam_train")
    base = job_dir(spark, "spam_train_model", data_dir, out_dir)
    quarantined_instances(raw.filter(F.col("collection") == collection)).write.mode("overwrite").parquet(
        base + "/skipped"
    )
    skipped = spark.read.parquet(base + "/skipped").agg(F.count(F.lit(1)).alias("skipped_lines"))
    skipped.write.mode("overwrite").parquet(base + "/skipped_count")
    model = train_model(_trainable(parse_instances(raw), collection), delta)
    model.write.mode("overwrite").parquet(base + "/weights")
    weights = spark.read.parquet(base + "/weights")
    write_model_text(weights, base + "/model")
    return weights


def write_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """feature, line: the trained model written as ``('feature', weight)`` text lines."""
    weights = spam_train_model(spark, data_dir, out_dir=out_dir)
    return model_lines(weights)


def spam_train_per_collection(spark: SparkSession, data_dir: str, delta: float = sgd.DELTA,
                              out_dir: str | None = None) -> DataFrame:
    """collection, feature, weight: each collection trained alone over its lines in order, in one job per chunk."""
    base = job_dir(spark, "spam_train_per_collection", data_dir, out_dir)
    inst = _trainable(training_lines(spark, data_dir), None).select("collection", "line_id", "y", "features")
    weights = sgd.train_sequences(inst, "collection", ["line_id"], delta)
    weights.write.mode("overwrite").partitionBy("collection").parquet(base + "/models")
    # With its schema given, a collection named 01 stays a string.
    return spark.read.schema(weights.schema).parquet(base + "/models").select("collection", "feature", "weight")


def spam_train_sharded(spark: SparkSession, data_dir: str, shards: int = SHARDS,
                       collection: str = COLLECTION, delta: float = sgd.DELTA) -> DataFrame:
    """feature, weight: shard = line_id mod ``shards``; shards train in parallel and are averaged."""
    inst = _trainable(training_lines(spark, data_dir), collection).select(
        F.pmod(F.col("line_id"), F.lit(shards)).alias("shard"), "line_id", "y", "features"
    )
    weights = sgd.train_sequences(inst, "shard", ["line_id"], delta)
    return sgd.average_shards(weights, "shard", inst.select("shard"))


def shuffle_order(lines: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``digest`` = lower-case hex MD5 of ``seed:doc_id``."""
    return lines.withColumn("digest", F.md5(F.concat(F.lit(f"{seed}:"), F.col("doc_id"))))


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = SEED, collection: str = COLLECTION) -> DataFrame:
    """line_id, doc_id, seq: 1-based position by (digest, line_id)."""
    lines = training_lines(spark, data_dir).filter(F.col("collection") == collection)
    ordered = shuffle_order(lines.select("line_id", "doc_id"), seed)
    return global_positions(ordered, [F.col("digest"), F.col("line_id")]).select("line_id", "doc_id", "seq")


def spam_train_shuffled(spark: SparkSession, data_dir: str, seed: int = SEED, collection: str = COLLECTION,
                        delta: float = sgd.DELTA, out_dir: str | None = None) -> DataFrame:
    """feature, weight trained in the seeded pseudo-random order; the text model folder is replaced."""
    base = job_dir(spark, "spam_train_shuffled", data_dir, out_dir) + f"/seed={seed}"
    inst = shuffle_order(_trainable(training_lines(spark, data_dir), collection), seed).select(
        F.lit("all").alias("seq"), "digest", "line_id", "y", "features"
    )
    weights = sgd.train_sequences(inst, "seq", ["digest", "line_id"], delta)
    weights.select("feature", "weight").write.mode("overwrite").parquet(base + "/weights")
    out = spark.read.parquet(base + "/weights")
    write_model_text(out, base + "/model")
    return out


def spam_train_resume(spark: SparkSession, data_dir: str, collection: str = COLLECTION,
                      delta: float = sgd.DELTA, out_dir: str | None = None) -> DataFrame:
    """feature, weight: the saved model trained further; untouched weights survive."""
    base = job_dir(spark, "spam_train_resume", data_dir, out_dir)
    start = saved_model(spark, data_dir)
    model = train_model(_trainable(training_lines(spark, data_dir), collection), delta, start=start)
    model.write.mode("overwrite").parquet(base + "/weights")
    out = spark.read.parquet(base + "/weights")
    write_model_text(out, base + "/model")
    return out


def spam_train_restartable(spark: SparkSession, data_dir: str, collection: str = COLLECTION,
                           delta: float = sgd.DELTA, budget: int = 200_000, out_dir: str | None = None,
                           stop_after: int | None = None) -> DataFrame:
    """feature, weight of one ordered pass that commits after every chunk.

    The chunk plan is written once. After each chunk the weights are written
    as a new version and a commit row (chunk, last applied line_id) is
    appended; a restarted run resumes after the last committed chunk, so each
    line is applied exactly once. ``stop_after`` stops this run after that
    many commits (raising ``JobInterrupted``).
    """
    tag = content_tag(read_table(spark, data_dir, "spam_train"), delta, budget)
    base = job_dir(spark, "spam_train_restartable", data_dir, out_dir) + f"/{collection}/{tag}"
    plan = try_read_parquet(spark, base + "/plan")
    if plan is None:
        inst = _trainable(training_lines(spark, data_dir), collection).select(
            F.lit("all").alias("seq"), "line_id", "y", "features"
        )
        sgd.chunk_plan(inst, "seq", ["line_id"], budget).write.mode("overwrite").partitionBy("chunk").parquet(base + "/plan")
        plan = spark.read.parquet(base + "/plan")
    commits = try_read_parquet(spark, base + "/commits")
    first, start = 0, None
    if commits is not None and commits.limit(1).count():
        last = int(commits.agg(F.max("chunk")).first()[0])
        first = last + 1
        start = spark.read.parquet(f"{base}/weights/v={last}")
    n_chunks = sgd.chunk_count(plan)
    applied = [0]

    def commit(weights: DataFrame, k: int) -> DataFrame:
        path = f"{base}/weights/v={k}"
        weights.write.mode("overwrite").parquet(path)
        last_line = plan.filter(F.col("chunk") == k).agg(F.max("line_id")).first()[0]
        spark.createDataFrame([(k, last_line)], "chunk int, last_line_id bigint").write.mode("append").parquet(
            base + "/commits"
        )
        applied[0] += 1
        if stop_after is not None and applied[0] >= stop_after and k + 1 < n_chunks:
            raise JobInterrupted(f"stopped after chunk {k}")
        return spark.read.parquet(path)

    if first < n_chunks:
        weights = sgd.train_sequences(plan.drop("chunk").limit(0), "seq", ["line_id"], delta,
                                      start, budget, store=commit, first_chunk=first, planned=plan)
    else:
        weights = start
    final = weights.select("feature", "weight")
    final.write.mode("overwrite").parquet(base + "/final")
    return spark.read.parquet(base + "/final")


def score_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, doc_id, score of every training line under the saved model."""
    return linear.score(training_lines(spark, data_dir), saved_model(spark, data_dir), "line_id", ("doc_id",))


def _classify_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.classify(test_lines(spark, data_dir), saved_model(spark, data_dir))


def spam_classify(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """line_id, doc_id, label, score, prediction; the text results folder is replaced."""
    base = job_dir(spark, "spam_classify", data_dir, out_dir)
    _classify_saved(spark, data_dir).write.mode("overwrite").parquet(base + "/table")
    out = spark.read.parquet(base + "/table")
    write_predictions_text(out, base + "/predictions")
    return out


def write_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """line_id, line: each prediction as a ``('doc_id', 'label', score, 'prediction')`` text line."""
    return prediction_lines(spam_classify(spark, data_dir, out_dir))


def spam_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: positives, negatives, one_minus_roca_pct of the saved model on the test set."""
    return evaluation.roc_report(cut_lineage(_classify_saved(spark, data_dir)))


def spam_evaluate_approx(spark: SparkSession, data_dir: str, bins: int = 10_000) -> DataFrame:
    """One row: one_minus_roca_pct_estimate from a ROC curve with at most ``bins`` points."""
    value = evaluation.one_minus_roca(cut_lineage(_classify_saved(spark, data_dir)), bins)
    return spark.createDataFrame([(value,)], "one_minus_roca_pct_estimate double")


def spam_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """threshold, spam_caught, ham_lost and their rates: what every possible threshold of the saved model would do to the test set."""
    return evaluation.threshold_curve(_classify_saved(spark, data_dir))


def spam_train_and_evaluate(spark: SparkSession, data_dir: str, collection: str = COLLECTION,
                            delta: float = sgd.DELTA, out_dir: str | None = None) -> DataFrame:
    """One row: model_features, test_rows, predicted_spam, one_minus_roca_pct.

    Writes the model, the predictions and the quality figure.
    """
    base = job_dir(spark, "spam_train_and_evaluate", data_dir, out_dir)
    model = train_model(_trainable(training_lines(spark, data_dir), collection), delta)
    model.write.mode("overwrite").parquet(base + "/weights")
    model = spark.read.parquet(base + "/weights")
    write_model_text(model, base + "/model")
    preds = linear.classify(test_lines(spark, data_dir), model)
    preds.write.mode("overwrite").parquet(base + "/predictions_table")
    preds = spark.read.parquet(base + "/predictions_table")
    write_predictions_text(preds, base + "/predictions")
    quality = evaluation.one_minus_roca(preds)
    counts = preds.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.when(F.col("prediction") == "spam", 1)).alias("predicted_spam"),
    )
    out = model.agg(F.count(F.lit(1)).alias("model_features")).crossJoin(counts).select(
        "model_features", "test_rows", "predicted_spam",
        F.lit(quality).cast("double").alias("one_minus_roca_pct"),
    )
    out.write.mode("overwrite").parquet(base + "/quality")
    return spark.read.parquet(base + "/quality")


def spam_evaluate_per_collection(spark: SparkSession, data_dir: str, delta: float = sgd.DELTA,
                                 out_dir: str | None = None) -> DataFrame:
    """collection, model_features, predicted_spam, one_minus_roca_pct: one model per collection.

    All collections train in the same chunk jobs; every model then scores the
    same test set in one join keyed by (collection, feature).
    """
    base = job_dir(spark, "spam_evaluate_per_collection", data_dir, out_dir)
    models = spam_train_per_collection(spark, data_dir, delta, out_dir)
    tests = test_lines(spark, data_dir)
    occ = tests.select("line_id", "label", F.explode_outer("features").alias("feature"))
    # One name per training collection, a handful by construction; one without a trained feature scores 0.
    trained = read_table(spark, data_dir, "spam_train").filter(F.col("collection").isNotNull())
    names = sorted(r["collection"] for r in trained.select("collection").distinct().collect())
    every = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    per = tests.select(F.explode(every).alias("collection"), "line_id", "label")
    sums = occ.join(models, "feature").groupBy("collection", "line_id").agg(F.sum("weight").alias("_s"))
    preds = per.join(sums, ["collection", "line_id"], "left").select(
        "collection", "line_id", "label", F.coalesce(F.col("_s"), F.lit(0.0)).alias("score")
    ).withColumn("prediction", F.when(F.col("score") > 0, "spam").otherwise("ham"))
    preds.write.mode("overwrite").partitionBy("collection").parquet(base + "/predictions")
    preds = cut_lineage(spark.read.schema(preds.schema).parquet(base + "/predictions"))
    rows = []
    for name in names:
        scored = preds.filter(F.col("collection") == name)
        rows.append((name, evaluation.one_minus_roca(scored)))
    quality = spark.createDataFrame(rows, "collection string, one_minus_roca_pct double")
    feats = models.groupBy("collection").agg(F.count(F.lit(1)).alias("model_features"))
    spam = preds.groupBy("collection").agg(F.count(F.when(F.col("prediction") == "spam", 1)).alias("predicted_spam"))
    return quality.join(feats, "collection", "left").join(spam, "collection", "left").select(
        "collection",
        F.coalesce("model_features", F.lit(0)).alias("model_features"),
        F.coalesce("predicted_spam", F.lit(0)).alias("predicted_spam"),
        "one_minus_roca_pct",
    )


def spam_classify_by_vote(spark: SparkSession, data_dir: str, delta: float = sgd.DELTA, out_dir: str | None = None) -> DataFrame:
    """line_id, doc_id, label, spam_votes, prediction: one model per training collection votes on every test line.

    A model votes spam if its score, rounded to 9 decimals, is positive. More than half of the
    models must vote spam. A collection whose lines have no features has a model too, which
    never does. The models and predictions are written, replacing earlier ones.
    """
    base = job_dir(spark, "spam_classify_by_vote", data_dir, out_dir)
    models = spam_train_per_collection(spark, data_dir, delta, out_dir)
    trained = _trainable(training_lines(spark, data_dir), None).agg(F.count_distinct("collection").alias("_models"))
    tests = test_lines(spark, data_dir)
    spam = linear.scores_by_model(tests, models, "collection").filter(F.round("score", 9) > 0)
    votes = spam.groupBy("line_id").agg(F.count(F.lit(1)).cast("int").alias("spam_votes"))
    voted = tests.join(votes, "line_id", "left").crossJoin(one_row(trained)).withColumn("spam_votes", F.coalesce("spam_votes", F.lit(0)))
    verdict = F.when(2 * F.col("spam_votes") > F.col("_models"), "spam").otherwise("ham")
    voted.select("line_id", "doc_id", "label", "spam_votes", verdict.alias("prediction")).write.mode("overwrite").parquet(base + "/predictions")
    return spark.read.parquet(base + "/predictions")


def spam_train_joint(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """feature, weight of the best model for all collections together; the text model folder is replaced."""
    base = job_dir(spark, "spam_train_joint", data_dir, out_dir)
    joint.train_jointly(_trainable(training_lines(spark, data_dir), None)).write.mode("overwrite").parquet(base + "/weights")
    weights = spark.read.parquet(base + "/weights")
    write_model_text(weights, base + "/model")
    return weights


def spam_train_sharded_sweep(spark: SparkSession, data_dir: str, shard_counts: tuple[int, ...] = SWEPT_SHARDS,
                             collection: str = COLLECTION, delta: float = sgd.DELTA) -> DataFrame:
    """shards, model_features, one_minus_roca_pct: what averaging more and more shards costs in quality.

    The shards of all counts train side by side in the same jobs.
    """
    counts = F.explode(F.array(*[F.lit(n) for n in shard_counts])).alias("shards")
    dealt = _trainable(training_lines(spark, data_dir), collection).select(counts, "line_id", "y", "features")
    dealt = dealt.withColumn("shard", F.concat_ws("/", F.pmod("line_id", "shards"), "shards"))
    weights = sgd.train_sequences(dealt, "shard", ["line_id"], delta).withColumn("shards", F.substring_index("shard", "/", -1).cast("int"))
    filled = dealt.groupBy("shards").agg(F.count_distinct("shard").alias("_filled"))
    sums = weights.groupBy("shards", "feature").agg(F.sum("weight").alias("_sum"))
    models = cut_lineage(sums.join(filled, "shards").select("shards", "feature", (F.col("_sum") / F.col("_filled")).alias("weight")))
    tests = test_lines(spark, data_dir)
    known = linear.scores_by_model(tests, models, "shards")
    scored = tests.select(counts, "line_id", "label").join(known, ["shards", "line_id"], "left")
    scored = cut_lineage(scored.select("shards", "label", F.round(F.coalesce("score", F.lit(0.0)), 9).alias("score")))
    quality = [(n, evaluation.one_minus_roca(scored.filter(F.col("shards") == n))) for n in shard_counts]
    sizes = models.groupBy("shards").agg(F.count(F.lit(1)).alias("model_features"))
    return spark.createDataFrame(quality, "shards int, one_minus_roca_pct double").join(sizes, "shards", "left").select(
        "shards", F.coalesce("model_features", F.lit(0)).alias("model_features"), "one_minus_roca_pct"
    )
