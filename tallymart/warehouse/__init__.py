"""The star schema and its full and incremental loads."""
