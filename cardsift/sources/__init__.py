"""Table I/O and the shared scratch directory for intermediate results."""
