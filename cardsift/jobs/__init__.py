"""Batch jobs that read from one path and write to another. All are safe to rerun."""
