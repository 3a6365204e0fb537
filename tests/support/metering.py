"""Helpers for measuring the file reads and shuffle writes of a Spark workload."""

import json
from collections import Counter, defaultdict
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from eventquay.storage.filesystem import java_class

_BUFFER_SIZE_SETTING = "io.file.buffer.size"


def bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes a local session reads from files while `action` runs."""
    fs_class = java_class(spark, "org.apache.hadoop.fs.FileSystem")

    def get_total_bytes_read() -> int:
        return sum(stats.getBytesRead() for stats in fs_class.getAllStatistics())

    # Shrink the buffer: a 64 KB read-ahead after each seek would outweigh the requested pages.
    hadoop_conf = fs_class.getLocal(spark._jsc.hadoopConfiguration()).getConf()
    original_buffer_size = hadoop_conf.get(_BUFFER_SIZE_SETTING)
    hadoop_conf.set(_BUFFER_SIZE_SETTING, "1024")
    try:
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before
    finally:
        hadoop_conf.set(_BUFFER_SIZE_SETTING, original_buffer_size)


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> list[Counter]:
    """Return shuffle `rows` and `bytes` written per stage of `action`, from a dedicated event log."""
    sc = spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with TemporaryDirectory() as log_dir:
        log_uri = java_class(spark, "java.net.URI")(Path(log_dir).as_uri())
        listener_class = java_class(
            spark, "org.apache.spark.scheduler.EventLoggingListener"
        )
        listener = listener_class("work", sc.applicationAttemptId(), log_uri, conf)
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "work").read_bytes().splitlines())

    stage_metrics = defaultdict(Counter)
    for event in events:
        if metrics := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
            num_rows = metrics["Shuffle Records Written"]
            num_bytes = metrics["Shuffle Bytes Written"]
            stage_metrics[event["Stage ID"]].update(rows=num_rows, bytes=num_bytes)
    return list(stage_metrics.values())


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle bytes written while `action` runs."""
    return sum(stage["bytes"] for stage in measure_shuffle_writes(spark, action))
