"""SparkSession setup for the CLI and tests. The library works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resource settings come from ``conf`` or spark-submit."""
    builder = SparkSession.builder.appName("wordloom")
    return builder.config(map={**DEFAULTS, **(conf or {})}).getOrCreate()
