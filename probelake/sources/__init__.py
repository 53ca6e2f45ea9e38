"""Readers and writers: raw objects, manifests, the lake and CSV files."""
