"""Global positions and running totals without funnelling rows through one task.

A window ordered over the whole table runs in a single partition. Here the
table is range-partitioned and sorted, materialized so partition contents are
fixed, and each row's position is its partition's offset plus its index
within the partition; only one count per partition reaches the offsets table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minekit.runtime import cut_lineage

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list, name: str = "seq", partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name`` = 1-based position in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    # The id is (partition index << 33) + row index, assigned in scan order.
    with_id = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = with_id.select(
        "*",
        F.shiftright(F.col("_mid"), 33).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_idx"),
    ).drop("_mid")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_idx") + 1)
        .drop("_pid", "_idx", "_offset")
    )


def running(df: DataFrame, by: str, values: dict[str, tuple[str, str]], before: bool = False, partitions: int | None = None) -> DataFrame:
    """``df`` plus running sums and maxima over all its rows, in ascending order of the number ``by``.

    ``values`` maps each new column to ``("sum", column)`` or ``("max", column)``. Rows with equal ``by``
    count together, so they get equal values; with ``before``, which needs whole numbers, a row sees only rows with a smaller ``by``.
    Each range of ``by`` is summed up by a task of its own, and what all earlier ranges hold is added from one row per range.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, by).withColumn("_pid", F.spark_partition_id()))
    function = {"sum": F.sum, "max": F.max}
    totals = ranged.groupBy("_pid").agg(*[function[how](c).alias(name) for name, (how, c) in values.items()])
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_pid", *[function[how](name).over(earlier).alias(f"_{name}") for name, (how, _) in values.items()])
    so_far = Window.partitionBy("_pid").orderBy(by).rangeBetween(Window.unboundedPreceding, -1 if before else Window.currentRow)
    within = ranged.select("*", *[function[how](c).over(so_far).alias(name) for name, (how, c) in values.items()])

    def both(name: str, how: str):
        if how == "max":
            return F.greatest(name, f"_{name}")
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))

    kept = [c for c in df.columns if c not in values]
    return within.join(F.broadcast(carried), "_pid").select(*kept, *[both(name, how).alias(name) for name, (how, _) in values.items()])
