"""The peer graph, one adjacency text line per row: ``node n1 n2 ...``.

Lines split at runs of white space; blank lines are skipped. A line with a
field that is not a decimal integer in 0..2^63-1 is quarantined. The first
field is the node, the rest its out-neighbours in order (repeats and
self-loops kept). Lines with identical fields count once; a node's other lines
are concatenated in ``line_id`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.runtime import read_table

_FIELDS = r"\S+"
_DIGITS = "^[0-9]+$"


def split_adjacency(raw: DataFrame) -> DataFrame:
    """Non-blank lines with their fields and a validity flag."""
    fields = F.regexp_extract_all(F.col("line"), F.lit(_FIELDS), 0)
    return (
        raw.select("line_id", "line", fields.alias("fields"))
        .filter(F.size("fields") > 0)
        .withColumn(
            "valid",
            F.forall(
                "fields",
                lambda f: f.rlike(_DIGITS) & f.try_cast("bigint").isNotNull(),
            ),
        )
    )


def malformed_lines(raw: DataFrame) -> DataFrame:
    """Quarantine rows: line_id, line, reason."""
    return (
        split_adjacency(raw)
        .filter(~F.col("valid"))
        .select("line_id", "line", F.lit("field is not a decimal integer below 2^63").alias("reason"))
    )


def parse_adjacency(raw: DataFrame) -> DataFrame:
    """One row per node: node, neighbors array<bigint>, degree int.

    The parsed lines are hash-partitioned on the node once; de-duplicating
    identical lines and concatenating a node's lines both reuse that
    partitioning, so the whole parse costs one shuffle.
    """
    # A filter on the graph may be evaluated before that on valid lines, so no field may fail here.
    ids = F.transform("fields", lambda f: f.try_cast("bigint"))
    lines = (
        split_adjacency(raw)
        .filter(F.col("valid"))
        .select("line_id", ids.alias("ids"))
        .withColumn("node", F.get("ids", F.lit(0)))
        .repartition("node")
    )
    distinct_lines = lines.groupBy("node", "ids").agg(F.min("line_id").alias("first_line"))
    per_node = distinct_lines.groupBy("node").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("first_line"),
                    F.slice(F.col("ids"), 2, F.size(F.col("ids"))).alias("nbrs"),
                )
            )
        ).alias("parts")
    )
    neighbors = F.flatten(F.transform("parts", lambda p: p["nbrs"]))
    return per_node.select("node", neighbors.alias("neighbors")).withColumn(
        "degree", F.size("neighbors")
    )


def read_graph(spark: SparkSession, data_dir: str, table: str = "peer_adjacency") -> DataFrame:
    return parse_adjacency(read_table(spark, data_dir, table))


def read_malformed(spark: SparkSession, data_dir: str, table: str = "peer_adjacency") -> DataFrame:
    return malformed_lines(read_table(spark, data_dir, table))


def edges(graph: DataFrame) -> DataFrame:
    """One row per neighbour entry: src, dst."""
    return graph.select(F.col("node").alias("src"), F.explode("neighbors").alias("dst"))
