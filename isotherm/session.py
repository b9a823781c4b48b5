"""Spark session builders for the CLI and local mode.

Jobs can run in any session: none depends on the session time zone or ANSI mode.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_job_session(app_name: str) -> SparkSession:
    """Return a session whose master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS).getOrCreate()


def create_local_session(cores: int = 8, memory: str = "4g") -> SparkSession:
    """Return a local-mode session that partitions even small tables across its cores."""
    return (
        SparkSession.builder.appName("isotherm")
        .master(f"local[{cores}]")
        .config(map=_SETTINGS)
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.files.openCostInBytes", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
