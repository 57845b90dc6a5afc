"""Batch jobs that publish tables: source loads, star schema loads and dashboard refreshes."""
