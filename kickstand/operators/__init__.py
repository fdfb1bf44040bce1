"""Reusable DataFrame transformations that never require a whole group to fit in one task."""
