"""A stored index from words to the lines they stand in.

The index is a Parquet folder partitioned by a hash of the word and sorted by
word. A lookup opens only the partitions of its words, and within them only the
parts that may hold them, so its cost follows the requests and not the corpus.
The number of lines is stored beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.operators.text import line_tokens
from minekit.runtime import cut_lineage, task_count

#: Index rows in a partition, about, and the most partitions an index is cut into.
PARTITION_ROWS, MOST_PARTITIONS = 1_000_000, 4096
INDEX_COLUMNS = "token string, line_id bigint, occurrences bigint, first_position int, bucket int"


def line_words(lines: DataFrame) -> DataFrame:
    """token, line_id, occurrences, first_position (from 0) for every word of every line."""
    places = line_tokens(lines).select("line_id", F.posexplode("tokens").alias("position", "token"))
    counted = places.groupBy("line_id", "token").agg(F.count(F.lit(1)).alias("occurrences"), F.min("position").alias("first_position"))
    return counted.select("token", "line_id", "occurrences", "first_position")


def _bucket(token: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(buckets)).cast("int")


class WordIndex:
    """An index in the folder ``path``; ``write`` makes it, replacing an earlier one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.lines, self.buckets = spark.read.parquet(path + "/size").first()

    @classmethod
    def write(cls, lines: DataFrame, path: str) -> WordIndex:
        """Index ``lines`` (line_id, text). Frequent words are split over several tasks and files."""
        spark = lines.sparkSession
        words = cut_lineage(line_words(lines))
        buckets = min(MOST_PARTITIONS, 16 + words.count() // PARTITION_ROWS)
        placed = words.withColumn("bucket", _bucket("token", buckets))
        ordered = placed.repartitionByRange(task_count(spark), "bucket", "token", "line_id").sortWithinPartitions("bucket", "token", "line_id")
        ordered.write.mode("overwrite").partitionBy("bucket").parquet(path + "/words")
        lines.agg(F.count(F.lit(1)).alias("lines"), F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(path + "/size")
        return cls(spark, path)

    def table(self) -> DataFrame:
        """The whole index: token, line_id, occurrences, first_position."""
        return self._rows().drop("bucket")

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(INDEX_COLUMNS).parquet(self.path + "/words")

    def word(self, token: str) -> DataFrame:
        """The index rows of one word."""
        bucket = self.spark.range(1).select(_bucket(F.lit(token), self.buckets)).first()[0]
        return self._rows().where((F.col("bucket") == bucket) & (F.col("token") == token)).drop("bucket")

    def words(self, tokens: DataFrame) -> DataFrame:
        """The index rows of many words, given as a column ``token``; only their partitions are read."""
        wanted = tokens.select("token", _bucket("token", self.buckets).alias("bucket")).distinct()
        touched = [r.bucket for r in wanted.select("bucket").distinct().collect()]  # as many as the index has partitions, at most
        return self._rows().where(F.col("bucket").isin(touched)).join(wanted, ["bucket", "token"], "left_semi").drop("bucket")
