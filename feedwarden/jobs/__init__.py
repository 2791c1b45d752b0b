"""Batch job entry points. Each reads the given paths, writes its tables and is safe to rerun."""
