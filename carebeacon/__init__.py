"""Spark jobs for health-event extracts, an alert registry and identifier lookups."""

__version__ = "0.1.0"
