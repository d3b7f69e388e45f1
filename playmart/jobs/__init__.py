"""Batch jobs that persist state in an output directory and are safe to interrupt and rerun."""
