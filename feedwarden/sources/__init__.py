"""Readers and writers for declared input tables, date-partitioned outputs and journals."""
