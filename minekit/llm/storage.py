"""Tables that a job writes once and reads again."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from minekit.runtime import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to a new Parquet folder beside the checkpoints, which all executors share, and read it from there."""
    return stored_together([df])


def stored_together(parts: Iterable[DataFrame]) -> DataFrame:
    """The same for the rows of several tables, at least one, each written before the next is asked for."""
    path = ""
    for df in parts:
        path = path or f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
        df.write.mode("append").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
