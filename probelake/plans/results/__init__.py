"""Analyses of each test's results."""
