"""Spark jobs for a used-car classifieds warehouse, from page ingestion to price analysis."""

__version__ = "0.1.0"
