"""Spark pipelines for bike-share availability and weather data: ingest, explore, train, score and publish."""

__version__ = "0.1.0"
