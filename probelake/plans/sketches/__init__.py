"""Approximate aggregations using compact, single-pass sketches."""
