"""Spark session configuration tuned for these jobs. The library also works with any existing session."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # HotSpot does not JIT-compile larger methods, so above this size it is faster to skip whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The exhibits have many columns, so code generation and plan descriptions add noticeable overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Shuffle files are no longer needed once a step has been materialized.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps (session, config key) to (reference count, value before the first override).
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    name: str = "ratewright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and partition counts are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. With concurrent jobs, the last to exit restores the original values."""
    with _OVERRIDES_LOCK:
        for key in settings:
            ref_count, original_value = _ACTIVE_OVERRIDES.get(
                (spark, key), (0, spark.conf.get(key, None))
            )
            _ACTIVE_OVERRIDES[spark, key] = ref_count + 1, original_value
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        with _OVERRIDES_LOCK:
            for key in settings:
                ref_count, original_value = _ACTIVE_OVERRIDES.pop((spark, key))
                if ref_count > 1:
                    _ACTIVE_OVERRIDES[spark, key] = ref_count - 1, original_value
                elif original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)
