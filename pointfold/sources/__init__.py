"""Readers, writers and durable job state."""
