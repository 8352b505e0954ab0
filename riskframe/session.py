"""SparkSession setup for the CLI. The settings also suit any other session that runs these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Whole-stage codegen fuses up to 100 columns into one method by default. Scanning the 76 columns of a million
    # applications is several times slower that way than with the small methods Spark generates for wider rows.
    "spark.sql.codegen.maxFields": "32",
    # Each tree level takes two stages, and the single-threaded scheduler zero-fills a whole block per stage broadcast.
    "spark.broadcast.blockSize": "256k",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Memory, executors and shuffle partitions are left to the cluster configuration."""
    builder = SparkSession.builder.appName("riskframe").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
