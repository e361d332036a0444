"""Helpers for collecting Spark task metrics from event logs."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, log_dir: Path, action: Callable) -> int:
    """Count the rows read by all tasks during ``action``, logging events to ``log_dir``, which must not exist yet."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in _collect_task_metrics(spark, log_dir, action)
    )


def count_rows_shuffled(spark: SparkSession, log_dir: Path, action: Callable) -> int:
    """Like ``count_rows_read``, but count the shuffle records written."""
    task_metrics = _collect_task_metrics(spark, log_dir, action)
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def _collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable
) -> list[dict]:
    log_dir.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
