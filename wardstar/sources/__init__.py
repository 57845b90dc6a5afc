"""Readers and writers for Parquet, CSV, JDBC, published tables and shared scratch space."""
