"""Constraint checks, profiling and source exploration."""
