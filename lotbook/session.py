"""Spark session helpers and the shared checkpoint directory for intermediate results."""

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LAST_BATCH_BYTES_KEY = "spark.lotbook.lastArrowBatchBytes"
# At or above this many cores per input file, a shuffle is cheaper than leaving cores idle.
CORES_PER_FILE = 4
TASK_ROWS = "spark.lotbook.taskRows"
DEFAULT_TASK_ROWS = 500_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates more than the default 100 classes, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_materialized: WeakSet[DataFrame] = WeakSet()
_shared_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The defaults affect only performance, never results."""
    builder = SparkSession.builder.appName("lotbook")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed to fit ``rows`` rows in memory, using all cores if more than one.

    Spark sizes tasks by compressed shuffle bytes and caps their number at the shuffle partition
    count. Narrow rows that fan out within a task therefore need an explicit task count.
    """
    num_tasks = math.ceil(rows / int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS))))
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def repartition_for_parsing(rows: DataFrame) -> DataFrame:
    """Repartition before expensive parsing if there are far fewer input files than cores.

    A multi-line CSV file, gzip file or Parquet row group is not splittable, so one task would
    otherwise parse all of it. Input with many files or from a non-file source is returned as is.
    """
    spark = rows.sparkSession
    num_files = 0 if rows.isStreaming else len(rows.inputFiles())
    has_few_files = (
        0 < num_files * CORES_PER_FILE <= spark.sparkContext.defaultParallelism
    )
    return rows.repartition(get_shuffle_partitions(spark)) if has_few_files else rows


def limit_arrow_batches(spark: SparkSession, max_bytes: int | None) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the user has set a limit.

    None removes the cap, which suits narrow rows: Spark checks the batch size after every row,
    which costs more than sorting and sending the row. The limit on rows per batch still applies.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) in (
        None,
        spark.conf.get(_LAST_BATCH_BYTES_KEY, None),
    ):
        for key in (_LAST_BATCH_BYTES_KEY, ARROW_BATCH_BYTES_KEY):
            spark.conf.set(key, str(max_bytes or 2**31 - 1))


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="lotbook-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/lotbook-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` once to the shared directory, so the result survives executor loss."""
    if rows not in _materialized:
        shared_folder(rows.sparkSession)
        rows = rows.checkpoint()
        _materialized.add(rows)
    return rows


def materialize_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but write compressed Parquet to allow data skipping on read."""
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
