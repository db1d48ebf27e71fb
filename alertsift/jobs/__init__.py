"""Batch jobs that write to warehouse tables. Each is safe to rerun after a failure."""
