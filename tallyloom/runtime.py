"""Shared Spark runtime utilities: durable staging storage, parallelism and size checks."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Nothing polls for staging tables, so they don't need a _SUCCESS marker.
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_owned_staging_paths: ContextVar[list[str] | None] = ContextVar(
    "own_stages", default=None
)


class SizeLimitError(ValueError):
    """Raised when a result that must be small, such as a model or a list of report columns, exceeds its limit."""


class ControlCheckError(ValueError):
    """Raised when a control total, row count or completeness check fails. `path` points to all the failing rows."""

    def __init__(self, message: str, path: str | None = None):
        super().__init__(message)
        self.path = path


def _is_cluster_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] != "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if _is_cluster_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID so a run's data can expire together."""
    return f"{get_shared_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a Parquet staging table in the shared directory and read it back.

    The table survives executor loss and truncates the lineage. Its size is also known, so Spark broadcasts it
    in later joins exactly when it is small enough.
    """
    path = new_staging_path(df.sparkSession, "stage")
    df.write.option(_SUCCESS_MARKER_KEY, "false").parquet(path)
    if (staging_paths := _owned_staging_paths.get()) is not None:
        staging_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the staging tables that `materialize` wrote inside the block.

    Save any results that are needed afterwards before the block exits.
    """
    token = _owned_staging_paths.set(staging_paths := [])
    try:
        yield
    finally:
        _owned_staging_paths.reset(token)
        for hadoop_path in map(spark._jvm.org.apache.hadoop.fs.Path, staging_paths):
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for iterative use and unpersist it on exit. Lost partitions are recomputed from lineage."""
    try:
        yield df.cache()
    finally:
        df.unpersist()


@contextmanager
def small_batches(spark: SparkSession, max_bytes: int = 2 << 20) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about `max_bytes` for actions inside the block.

    Use this for large rows, such as full documents, where default batches take a lot of memory and each Python
    worker holds several at once. The previous session setting is restored on exit.
    """
    previous_value = spark.conf.get(ARROW_BATCH_BYTES_KEY, None)
    spark.conf.set(ARROW_BATCH_BYTES_KEY, max_bytes)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        else:
            spark.conf.set(ARROW_BATCH_BYTES_KEY, previous_value)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise `SizeLimitError` instead of truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"expected at most {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as model coefficients, via Arrow so reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def compute_num_partitions(
    spark: SparkSession, num_rows: int = 0, rows_per_task: int = 500_000
) -> int:
    """Return enough partitions to use every core and to process `num_rows` with at most `rows_per_task` per task.

    In cluster mode, executors may not have started yet, so the shuffle partition count is also a lower bound.
    """
    min_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if _is_cluster_mode(spark)
        else 1
    )
    return max(
        spark.sparkContext.defaultParallelism,
        min_partitions,
        math.ceil(num_rows / rows_per_task),
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows, such as time series to fit, across all cores.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce these rows into one task.
    """
    return df.repartition(compute_num_partitions(df.sparkSession), *keys)


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Apply `repartition_across_cores` only if the input has fewer files than there are cores."""
    return (
        repartition_across_cores(df, *keys)
        if len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run an independent Spark action for each item concurrently, so that jobs can use each other's idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run zero-argument actions concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
