"""Spark jobs that ingest, curate and report on a monthly feed of apartment sales."""

__version__ = "0.1.0"
