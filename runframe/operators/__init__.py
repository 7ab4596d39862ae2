"""Reusable DataFrame transformations that do not require a group to fit in a single task."""
