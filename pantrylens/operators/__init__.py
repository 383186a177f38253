"""Reusable DataFrame transformations that do not read source tables."""
