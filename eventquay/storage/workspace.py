"""Scratch space for jobs, under the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from eventquay.storage.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventquay-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def temporary_workspace(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a shared folder scoped to a `with` block, for large files no result depends on."""
    return TemporaryFolder(spark, get_shared_root(spark), f"eventquay-{label}")


def create_workspace(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that lasts until the application exits."""
    return temporary_workspace(spark, label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once and read them back from shared storage.

    This truncates the lineage and survives executor loss. Unlike `checkpoint()`, it computes the
    rows once rather than twice, and downstream steps get column pruning and accurate size stats.
    """
    return _write_and_read_back(
        rows, f"{create_workspace(rows.sparkSession, label)}/rows"
    )


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like `materialize` whose tables are deleted when the `with` block exits."""
    with temporary_workspace(spark, label) as folder:
        table_ids = count()
        yield lambda rows: _write_and_read_back(rows, f"{folder}/{next(table_ids)}")


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions in a `with` block. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def clear_sort_order(rows: DataFrame) -> DataFrame:
    """Clear the plan's known output ordering. Spark 4.1 can't cache a sorted micro-batch."""
    return rows.coalesce(2**31 - 1)
