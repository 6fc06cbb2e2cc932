"""Data quality checks for keys, lengths and row counts, which a database would enforce or log but Parquet does not."""
