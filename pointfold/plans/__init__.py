"""Batch jobs that combine the operators and write their results."""
