"""Batch jobs that read inputs, run the operators and write tables. All are safe to restart."""
