"""Session settings, shared scratch storage and concurrent job submission."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from carelake.sources.files import AtomicFileStore

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 16

# Ids dominate table size. Zstandard compresses them by half, while Snappy barely compresses them.
PARQUET_OPTIONS = {"compression": "zstd"}

STARTUP_SETTINGS = {
    "spark.app.name": "carelake",
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides key skew from
    # adaptive query execution. This records accurate sizes for skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site for every column triples the time to build an expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every event id, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.config(map=STARTUP_SETTINGS | dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply ``RUNTIME_DEFAULTS`` without overriding settings that are already configured."""
    defaults = dict(RUNTIME_DEFAULTS)
    if _is_local(spark):
        # A stream opens one state store per partition; the default 200 overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting it lies in the SQL warehouse, which executors must be able to reach too.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        fallback_folder = (
            f"{spark.conf.get('spark.sql.warehouse.dir')}/carelake-scratch"
        )
        context.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR, None) or fallback_folder
        )
        if (
            _is_local(spark)
            and not AtomicFileStore(spark, context.getCheckpointDir()).exists()
        ):
            # In local mode the warehouse defaults to the working directory, which may be read-only.
            context.setCheckpointDir(SparkFiles.getRootDirectory())
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet, for accurate size statistics.

    Spark can then choose a broadcast join if the data is small and a shuffle join otherwise.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, **PARQUET_OPTIONS)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark jobs concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
