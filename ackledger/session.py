"""SparkSession creation and configuration."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "ackledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session whose time zone defaults to UTC. The master and resources come from ``spark-submit``."""
    defaults = {"spark.sql.session.timeZone": "UTC"}
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
