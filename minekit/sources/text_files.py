"""Plain text files as line tables, for inputs that arrive as text rather than parquet.

Every line becomes a row, blank lines included. ``line_id`` follows the order of
the file names and of the lines in each file (it is unique and increasing, not
dense), which is what the parsers need to de-duplicate, to keep a node's lines in
order and to train in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# monotonically_increasing_id holds the row's place in its partition in these bits.
_ROW_BITS = 33


def text_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """line_id, ``column``: one row per line of the text files under ``path``.

    Spark packs file splits into partitions by size, not in file order. The high
    bits of ``line_id`` therefore number the splits by file and offset; a split's
    lines stay in order within their partition, so the low bits come from there.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias(column),
        F.monotonically_increasing_id().alias("_at"),
    )
    number = F.row_number().over(Window.orderBy("_file", "_start"))
    splits = raw.select("_file", "_start").distinct().withColumn("_split", number.cast("bigint"))
    in_split = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # One row per file split, a list that Spark's driver holds anyway to plan the scan.
    return raw.join(F.broadcast(splits), ["_file", "_start"]).select(
        F.shiftleft("_split", _ROW_BITS).bitwiseOR(in_split).alias("line_id"), column
    )


def text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """A text corpus shaped like the ``play_lines`` table (play, line number and speaker are null)."""
    lines = text_lines(spark, path, "text")
    return lines.select(
        "line_id",
        F.lit(None).cast("bigint").alias("play_id"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("speaker"),
        "text",
    )
