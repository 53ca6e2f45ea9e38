"""Pre-load inspection of manifests and raw lines."""
