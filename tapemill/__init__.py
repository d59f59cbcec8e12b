"""Tapemill: market-feed ingestion, rollups, reports and trade analytics on Apache Spark."""

__version__ = "0.1.0"
