"""Readers for deliveries and staging tables, and Parquet table storage."""
