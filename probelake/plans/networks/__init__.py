"""Network participation over time."""
