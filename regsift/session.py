"""SparkSession setup for the CLI. Library functions use the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.app.name": "regsift",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition settings come from ``conf`` or spark-submit."""
    return SparkSession.builder.config(
        map={**DEFAULT_CONF, **(conf or {})}
    ).getOrCreate()
