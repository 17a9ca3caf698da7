"""Spark session creation and temporary configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# Adaptive query execution sizes shuffle partitions and files, picks broadcast joins from runtime
# statistics and splits skewed joins. Other settings come from spark-submit and cluster defaults.
_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Prevents concurrent threads from restoring each other's temporary config values.
_CONF_LOCK = RLock()


def build_session(
    app_name: str = "rowtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the library defaults."""
    merged_settings = {**_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def adjusted(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override settings for a short step that captures them, such as starting a stream.

    The overrides are visible to other threads that share the session.
    """
    with _CONF_LOCK:
        original_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)
