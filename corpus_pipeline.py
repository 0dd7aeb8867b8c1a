"""Prepare a corpus for training: from raw documents to token ids.

Every stage takes the session, the documents its predecessor kept, and the folder of
the other tables. It returns the documents it keeps, the last one their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.llm import decontamination, jaccard, pieces, quality, repeats
from minekit.llm.storage import stored
from minekit.runtime import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rejected documents, and boilerplate lines from the others."""
    verdicts = quality.judge(docs).where("kept").select("row", "frequent").dropDuplicates(["row"])
    kept = _packed(docs).withColumn("row", quality.row_hash(docs)).join(verdicts, "row")
    cleaned = F.udf(quality.without_lines, "string", useArrow=True)("text", "frequent")
    return _with_text(docs, kept, cleaned)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Of rows that share an id, the one with the smallest text stays. Rows without an id all stay.
    """
    first = jaccard.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    others = F.struct("text", *[c for c in docs.columns if c not in ("doc_id", "text")])
    one = docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(others).alias("row")).select("doc_id", "row.*")
    return one.select(*docs.columns).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cut = repeats.remove_repeats(_packed(docs))
    return _with_text(docs, cut.where("repeats.n_removed = 0 or repeats.n_removed < repeats.n_words"), F.col("text"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    Null and blank texts hold none, so they stay. Rows that share an id are judged each by its own text, and texts as a whole.
    """
    row = F.xxhash64("doc_id", "text")
    leaked = decontamination.leaks(docs.select(row.alias("row"), "text"), read_table(spark, data_dir, "benchmark"), "row")
    return _unpacked(docs, _packed(docs).withColumn("row", row).join(leaked.select("row").distinct(), "row", "left_anti"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, whole texts and repeated rows included; null texts have none."""
    return pieces.encode(docs, pieces.model_bytes())


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that stages work on, and all but the text in `packed`, so that no other name can clash with theirs."""
    return docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("packed"))


def _unpacked(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The columns of `docs` again."""
    return rows.select(*[F.col("text") if c == "text" else F.col("packed")[c].alias(c) for c in docs.columns])


def _with_text(docs: DataFrame, rows: DataFrame, text) -> DataFrame:
    changed = _unpacked(docs, rows.withColumn("text", text))
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, each to what the one before has written."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
