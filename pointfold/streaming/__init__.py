"""Structured Streaming jobs. Each job stores its state and checkpoint under one directory."""
