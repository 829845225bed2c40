"""Structured Streaming jobs that incrementally update tables from late, duplicate and out-of-order data."""
