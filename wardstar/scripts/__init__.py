"""Bulk extraction and auditing of SQL stored in text tables. The SQL is never executed."""
