"""Reusable DataFrame transformations. None of them writes job output."""
