"""The metric layer and the report datasets built on it."""
