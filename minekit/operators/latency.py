"""How requests arrived, day by day: how many, how late, and which were overtaken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minekit.operators.ranking import global_positions, running
from minekit.runtime import cut_lineage
from minekit.sources.requests import ACCEPTED

_DAY = 86_400_000_000


def overtaken(arrived: DataFrame) -> DataFrame:
    """``arrived`` (asked, arrived in microseconds) plus ``late``: a request asked later arrived strictly before.

    That is so if the latest ``asked`` among all earlier arrivals is later than the
    request's own. The maxima run over distinct times of arrival.
    """
    moments = arrived.groupBy("arrived").agg(F.max("asked").alias("last_asked"))
    latest = running(moments, "arrived", {"latest": ("max", "last_asked")}, before=True)
    return arrived.join(latest.select("arrived", "latest"), "arrived").withColumn("late", F.coalesce(F.col("latest") > F.col("asked"), F.lit(False))).drop("latest")


def arrival_report(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """day, requests, answered, late_arrivals, p95_delay_seconds per UTC day on which requests were typed.

    ``requests`` are classified (request_id, asked_at, status), ``arrivals`` first arrivals (request_id,
    arrived_at); only requests in both count. The 95% delay is one that occurred: the smallest
    that at least 95% of the day's requests do not exceed. It is found by its place among all
    delays in order of day and delay, so no task holds a whole day.
    """
    asked, came = F.unix_micros("asked_at"), F.unix_micros("arrived_at")
    joined = requests.join(arrivals, "request_id").select(
        asked.alias("asked"), came.alias("arrived"), F.col("status").isin(*ACCEPTED).alias("answered"), "request_id"
    )
    timed = cut_lineage(overtaken(joined)).withColumn("day", F.floor(F.col("asked") / _DAY)).withColumn("delay", F.col("arrived") - F.col("asked"))
    days = timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("answered").alias("answered"), F.count_if("late").alias("late_arrivals")
    )
    placed = cut_lineage(global_positions(timed.select("day", "delay", "request_id"), ["day", "delay", "request_id"], "place"))
    starts = placed.groupBy("day").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    # The first place p of a day, from 1, with 100 * p >= 95 * n.
    wanted = starts.select("day", (F.col("first") - 1 + F.floor((95 * F.col("n") + 99) / 100)).alias("place"))
    p95 = placed.join(wanted, ["day", "place"]).select("day", (F.col("delay") / 1_000_000).alias("p95_delay_seconds"))
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int"))
    return days.join(p95, "day").select(date.alias("day"), "requests", "answered", "late_arrivals", "p95_delay_seconds")
