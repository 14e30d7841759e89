"""Readers for the shop's source tables in Parquet files, the Spark catalog or a relational database."""
