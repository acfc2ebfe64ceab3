"""Structured Streaming versions of the report sections."""
