"""Streaming jobs that handle late, duplicate and out-of-order uploads."""
