"""Readers and writers for exports, CSV, Parquet folders, warehouse tables and scratch space."""
