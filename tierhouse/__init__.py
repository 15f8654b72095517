"""Layered data warehouses on PySpark: staging, a star schema, a Data Vault and downstream data marts."""

__version__ = "0.1.0"
