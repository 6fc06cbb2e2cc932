"""Spark session configuration, and the shared scratch storage that jobs use to truncate lineage."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.files import Files, literal_path

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
MAX_CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COMPRESSED_WRITE_OPTIONS = {"compression": "zstd"}
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_KEY: "true",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide a hot key from AQE skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Running all reports generates several hundred classes; the default cache size of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for the warehouse. Under spark-submit, leave ``master`` unset."""
    builder = SparkSession.builder.appName("tallymart").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Let adaptive query execution (AQE) split skewed join partitions even if that adds a shuffle.

    Most reports join on the order id and then count distinct orders. By default Spark does not split such a join's
    partitions, however skewed, so that it can reuse the partitioning. An existing session value is not overridden.
    """
    if spark.conf.get(FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_KEY, "true")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and SQL settings, but no temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tallymart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared directory, to be deleted when the application exits."""
    return Files(spark).make_temporary_folder(
        f"{get_shared_dir(spark)}/tallymart", prefix
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory.

    The result survives executor loss, and every later read sees the same rows in the same partitions
    and order. Row numbering and iterative jobs depend on both guarantees.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame, prefix: str, compress: bool = True) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared directory, kept until the application exits.

    Unlike a checkpoint, the table is compressed and supports column pruning. It survives executor loss, so
    upstream shuffle files are released immediately. Disable ``compress`` for a table of hashes, or one that is
    small relative to the job's input, where compression is not worth the cost.
    """
    return _materialize_in(df, create_scratch_dir(df.sparkSession, prefix), compress)


@contextmanager
def passing_stash(
    df: DataFrame, prefix: str, compress: bool = True
) -> Iterator[DataFrame]:
    """Like :func:`stash`, but delete the table when the ``with`` block exits. Use for large intermediate results."""
    spark = df.sparkSession
    with Files(spark).passing_folder(
        f"{get_shared_dir(spark)}/tallymart", prefix
    ) as scratch_dir:
        yield _materialize_in(df, scratch_dir, compress)


def _materialize_in(df: DataFrame, scratch_dir: str, compress: bool) -> DataFrame:
    spark = df.sparkSession
    path = f"{scratch_dir}/rows"
    force_skew_join_optimization(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(
            **(_COMPRESSED_WRITE_OPTIONS if compress else _UNCOMPRESSED_WRITE_OPTIONS)
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item concurrently, so that one job's stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
