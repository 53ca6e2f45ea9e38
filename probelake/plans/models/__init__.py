"""Fitted weights, effects, clusters and predictions."""
