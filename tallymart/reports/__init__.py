"""Sales and operations reports. Each takes a star schema and returns a DataFrame.

Unpartitioned windows are used only on aggregates with one row per calendar day.
"""
