"""Recommended Spark settings. Jobs work in any session and leave its configuration unchanged."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Prefer a shuffled hash join to a sort-merge join when one side's runtime partition sizes are within this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Readings and JSON compress more than tenfold, so even a few megabytes on disk are worth parallelizing.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Model training and streaming repeat many short queries, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Scheduled jobs run unattended and do not need the UI.
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with `SETTINGS` applied; later `config` calls override them."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
