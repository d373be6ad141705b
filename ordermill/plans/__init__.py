"""Batch jobs. Each chains operators, writes their results and is safe to rerun after a failure."""
