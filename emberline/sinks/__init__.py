"""Output sinks: Parquet tables, the point store and line protocol endpoints."""
