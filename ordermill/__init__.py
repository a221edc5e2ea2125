"""Marketplace analytics on Spark: raw exports to typed tables, a star schema and daily KPIs."""

__version__ = "0.1.0"
