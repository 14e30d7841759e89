"""Spark jobs that build analytics tables from a shop's normalised tables and keep them in sync."""

__version__ = "0.1.0"
