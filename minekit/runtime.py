"""Session-level helpers shared by every job.

Jobs take the session from the caller. This module decides where a job keeps
the tables it writes and where lineage is cut. Tables that a job reads twice are
checkpointed, not cached: Spark would reuse a cached plan for later reads of the
same path, even after its files have changed.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

OUTPUT_DIR_CONF = "minekit.output.dir"
TASKS_CONF = "minekit.tasks"


def task_count(spark: SparkSession) -> int:
    """Partitions for per-line work: ``minekit.tasks`` or the larger of the shuffle
    partition count and the default parallelism.

    Per-line work (tokenizing, pairing) can cost far more than its input
    bytes suggest, so these shuffles use a fixed count that adaptive
    execution does not merge away.
    """
    configured = spark.conf.get(TASKS_CONF, None)
    if configured:
        return int(configured)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def scan_tasks(raw: DataFrame) -> int:
    """Partitions for per-line work on a table just read: as many as its scan has, so that they grow with
    the input, and at least ``task_count``. Streams have no size to go by."""
    least = task_count(raw.sparkSession)
    return least if raw.isStreaming else max(least, raw.rdd.getNumPartitions())


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``minekit.output.dir`` wins when set; otherwise the session's warehouse
    folder, which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/minekit"
    return root.rstrip("/")


def input_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so runs over different inputs keep apart."""
    norm = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(norm.rstrip("/").encode("utf-8")).hexdigest()[:12]


def content_tag(df: DataFrame, *parameters: object) -> str:
    """Short tag of a table's rows, in any order, and of parameters; saved progress is valid only for its own tag."""
    found = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((*found, *parameters)).encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """Folder holding one job's tables for one input folder."""
    base = (out_dir or output_root(spark)).rstrip("/")
    return f"{base}/{job}/{input_tag(data_dir)}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when none is configured.

    The cluster's ``spark.checkpoint.dir`` is used when present; without it the
    folder goes under the job output root, which is shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    sc.setCheckpointDir(configured or output_root(spark) + "/_checkpoints")
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return it with a short plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_by(df: DataFrame, column: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder beside the checkpoints and read it from there; a filter on ``column`` reads only the rows it keeps."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row(df: DataFrame) -> DataFrame:
    """Mark a one-row DataFrame for broadcast; its size is fixed by construction."""
    return F.broadcast(df)


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a parquet folder, or ``None`` when it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
