"""SparkSession setup for the CLI. Library functions always use the caller's session."""

import contextlib
import threading
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_lock = threading.Lock()
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings`` applied over the defaults.

    Master, resources and parallelism come from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("spokewind")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextlib.contextmanager
def holding_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. The last thread to exit restores the original value."""
    with _conf_lock:
        ref_count, original_value = _conf_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name),
        )
        spark.conf.set(name, value)
        _conf_overrides[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _conf_lock:
            ref_count, original_value = _conf_overrides.pop((spark, name))
            if ref_count > 1:
                _conf_overrides[spark, name] = ref_count - 1, original_value
            else:
                spark.conf.set(name, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Have Spark delete shuffle files after each action instead of at garbage collection."""
    return holding_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
