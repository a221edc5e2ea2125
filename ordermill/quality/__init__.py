"""Data quality checks, quarantine and reconciliation. Problems are reported, never repaired."""
