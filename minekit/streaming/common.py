"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession


BATCH_BYTES_CONF = "minekit.stream.batch.bytes"
#: Bytes of files that one micro-batch takes up, about; it takes one file at least.
BATCH_BYTES = 64 << 20


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream every parquet file or folder named ``<table>*.parquet`` in ``data_dir``, oldest file first.

    Each micro-batch has a fixed cost, for its jobs and state, so its size goes by bytes: waiting small
    files are taken together. ``minekit.stream.batch.bytes`` changes the size. The schema is taken from the files present now, as a file stream needs one up front.
    """
    path = f"{data_dir.rstrip('/')}/{table}*.parquet"
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", int(spark.conf.get(BATCH_BYTES_CONF, str(BATCH_BYTES))))
        .parquet(path)
    )


def run_until_caught_up(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "update", max_batches: int | None = None) -> None:
    """Process everything available now through ``batch_fn``, then stop.

    ``max_batches`` stops after that many micro-batches in this run (the
    checkpoint keeps the rest for the next run).
    """
    if max_batches is not None:
        seen = [0]

        def limited(df: DataFrame, batch_id: int) -> None:
            if seen[0] >= max_batches:
                raise _Stop()
            batch_fn(df, batch_id)
            seen[0] += 1

        fn = limited
    else:
        fn = batch_fn
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as err:
        if max_batches is None or "_Stop" not in str(err):
            raise
    finally:
        if query.isActive:
            query.stop()


class _Stop(RuntimeError):
    """Ends a run after its batch allowance; the batch is not committed."""
