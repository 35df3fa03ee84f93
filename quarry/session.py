"""Spark session with the settings every quarry job assumes."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    # Timestamps in the tables carry no zone; pin the session so calendar dates never shift.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "quarry", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with quarry's defaults; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
