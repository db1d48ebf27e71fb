"""Data sources, sinks and storage utilities."""
