"""Reusable DataFrame transformations that take their columns and keys as arguments."""
