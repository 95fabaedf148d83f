"""Parcel record linkage and vacancy estimation on PySpark."""

__version__ = "0.1.0"
