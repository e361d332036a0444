"""SparkSession helpers for the CLI and local runs.

Jobs accept any session: their results do not depend on its time zone or ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.app.name": "airledger",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_cluster_session() -> SparkSession:
    """Create a session that leaves the master and resource settings to ``spark-submit``."""
    return SparkSession.builder.config(map=_COMMON_CONFIG).getOrCreate()


def create_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with input splits sized to spread small files across cores."""
    local_config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.openCostInBytes": "512k",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    builder = SparkSession.builder.master(f"local[{cores}]")
    return builder.config(
        map={**_COMMON_CONFIG, **local_config, **(settings or {})}
    ).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as session defaults, without overriding explicitly set values."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
