"""Feedwarden: schema-drift detection and contract healing for vendor JSON feeds, on Spark."""

__version__ = "0.1.0"
