"""Inventory ledgers, stock reports and demand planning on Apache Spark."""

__version__ = "0.1.0"
