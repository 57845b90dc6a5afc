"""Readmission and length-of-stay warehouse for a hospital network, built on PySpark."""

__version__ = "0.1.0"
