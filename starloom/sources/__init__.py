"""Feed readers and table storage: Parquet, CSV, JSON, JDBC and the shared scratch directory."""
