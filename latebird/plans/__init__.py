"""Batch jobs that write their results to storage and can be safely rerun after a failure."""
