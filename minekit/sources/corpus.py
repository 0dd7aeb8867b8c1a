"""The corpus: one row per line of play text.

A corpus file loaded twice leaves exact copies of rows under the same
``line_id``; they count once. Null text is an empty line, and empty or
white-space-only lines stay, because every line counts toward the number of
lines ``N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.runtime import read_table, scan_tasks

CORPUS_COLUMNS = ["line_id", "play_id", "line_no", "speaker", "text"]


def corpus_lines(raw: DataFrame, columns=CORPUS_COLUMNS) -> DataFrame:
    """Distinct lines by ``line_id`` with text kept byte for byte (null becomes '').

    Rows that share a ``line_id`` are whole copies of one line, so removing
    equal rows removes repeated loads. Only ``columns`` are read, so jobs that
    need just the text never scan the other columns. Rows are hash-partitioned
    on ``line_id`` first, into tasks whose number follows the size of the table and is not
    merged, since per-line work is heavy for its size: the row de-duplication then runs as a hash aggregate
    inside each partition with no second shuffle, and the result stays
    partitioned by ``line_id`` for the per-line steps that follow.
    """
    picked = [F.coalesce(F.col("text"), F.lit("")).alias("text") if c == "text" else F.col(c) for c in columns]
    return raw.select(*picked).repartition(scan_tasks(raw), "line_id").distinct()


def read_corpus(spark: SparkSession, data_dir: str, table: str = "play_lines",
                columns=("line_id", "text")) -> DataFrame:
    """Distinct corpus lines of ``<data_dir>/<table>.parquet`` with the given columns."""
    return corpus_lines(read_table(spark, data_dir, table), columns)
