"""Output sinks: Parquet tables with atomic commits, sorted exports and databases."""
