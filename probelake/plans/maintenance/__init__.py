"""Merge, compact and export tables derived from the lake."""
