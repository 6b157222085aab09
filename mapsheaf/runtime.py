"""Spark session utilities: checkpointing to shared storage, shipping the package to workers and sizing tasks."""

from __future__ import annotations

import gc
import importlib
import math
import os
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import Any
from urllib.parse import unquote

from pyarrow import RecordBatch, parquet
from pyspark import SparkFiles, TaskContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from mapsheaf.sources import storage

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
# Set in the executor environment to enable ``prepare_worker``.
FREEZE_MODULES_ENV_VAR = "MAPSHEAF_FREEZE_MODULES"
MAX_CONCURRENT_JOBS = 8
MOST_BROADCAST_ROWS = 200_000
# Spark sends Python batches of up to 64 MB, and processing files or shapes needs several times that in memory.
BATCH_BYTES = 1 << 20
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}

_lock = threading.Lock()
_shared_folders: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
_sessions_with_package: weakref.WeakSet = weakref.WeakSet()


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for this library's batch jobs. Any other session also works."""
    return (
        SparkSession.builder.appName("mapsheaf")
        # Capturing the Python call site of every column operation makes large plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false").config(
            f"spark.executorEnv.{FREEZE_MODULES_ENV_VAR}", "1"
        )
        # Streaming jobs checkpoint every micro-batch; this lets Spark clean up unreferenced checkpoints.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        configured_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None or _shared_folders.get(sc) != configured_dir
        ):
            sc.setCheckpointDir(configured_dir)
            _shared_folders[sc] = configured_dir
        elif current_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="mapsheaf-"))
        return sc.getCheckpointDir()


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Resolve a path without a scheme against the cluster's default file system, as Spark does."""
    path = os.fspath(path)
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get(
        "fs.defaultFS", "file:"
    )
    if default_fs.startswith("file:") or re.match(r"[a-z][a-z0-9+.-]*:/", path):
        return path
    if not path.startswith("/"):
        raise ValueError(f"On a cluster, give {path!r} as an absolute path or a URI")
    return default_fs.rstrip("/") + path


def new_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared folder, so that its rows survive executor loss."""
    shared_folder(frame.sparkSession)
    # Fresh column IDs avoid ambiguous self-joins with the DataFrames that the result was derived from.
    return frame.toDF(*frame.columns).checkpoint()


def checkpoint_all(*frames: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, (partial(checkpoint, frame) for frame in frames)
    )


def checkpoint_with(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and evaluate aggregates over it in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return checkpoint(observed), observation.get


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a checkpoint or Parquet scan before expensive work if it has too few partitions to use all cores.

    Spark sizes partitions by bytes and can't split a Parquet row group. Only small inputs are
    shuffled here, since large inputs already have many partitions.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    n_partitions = frame.rdd.getNumPartitions()
    if (
        n_cores // 2 < n_partitions <= n_cores
        and 0 < len(files := frame.inputFiles()) <= n_cores // 2
    ):
        n_partitions = sum(map(_count_row_groups, files))
    return frame.repartition(n_cores) if n_partitions <= n_cores // 2 else frame


def checkpoint_lookup_table(frame: DataFrame) -> DataFrame | None:
    """Checkpoint a narrow lookup table for joins, with a broadcast hint if it is small. Return None if it is empty."""
    checkpointed, metrics = checkpoint_with(frame, n_rows=count("*"))
    return (
        broadcast_if_small(checkpointed, metrics["n_rows"])
        if metrics["n_rows"]
        else None
    )


def broadcast_if_small(frame: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame unless ``n_rows`` exceeds ``MOST_BROADCAST_ROWS``."""
    return broadcast(frame) if n_rows <= MOST_BROADCAST_ROWS else frame


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings without overriding those that the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def activated(spark: SparkSession) -> Iterator[None]:
    """Temporarily make ``spark`` the thread's active session, for Spark calls that only use the active session."""
    session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        if previous_session.isDefined():
            session_class.setActiveSession(previous_session.get())


def get_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism; Spark's file sources otherwise start one task per file."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's cluster."""
    sc = spark.sparkContext
    with _lock:
        if sc in _sessions_with_package:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            zip_path = Path(
                SparkFiles.getRootDirectory(),
                "outgoing",
                f"{package_dir.name}-bundle.zip",
            )
            zip_path.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(zip_path, "w") as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            sc.addPyFile(str(zip_path))
        _sessions_with_package.add(sc)


def prepare_worker() -> None:
    """Exclude already loaded modules from garbage collection in a Python worker, if the session enables it.

    Spark runs a full collection after every task, and traversing pandas and Arrow objects each time takes
    longer than a small task does. Arrow would import pandas on first use anyway.
    """
    if os.environ.get(FREEZE_MODULES_ENV_VAR) and TaskContext.get() is not None:
        importlib.import_module("pandas")
        gc.freeze()


def small_slices(batch: RecordBatch) -> Iterator[RecordBatch]:
    """Split a batch into slices of about ``BATCH_BYTES``, for lazy operators, which can't set ``SMALL_BATCH_CONF``."""
    n_rows = math.ceil(len(batch) / max(batch.nbytes // BATCH_BYTES, 1)) or 1
    return (batch.slice(offset, n_rows) for offset in range(0, len(batch), n_rows))


def compute_task_count(
    spark: SparkSession, amount: float, least: float, most: float
) -> int:
    """Return the number of tasks needed for ``amount`` of work.

    No task gets more than ``most``, and idle cores are used as long as each task gets at least ``least``.
    """
    return max(
        1,
        math.ceil(amount / most),
        min(spark.sparkContext.defaultParallelism, int(amount // least)),
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _count_row_groups(uri: str) -> int:
    with storage.open_file(unquote(uri)) as file:
        return parquet.read_metadata(file).num_row_groups
