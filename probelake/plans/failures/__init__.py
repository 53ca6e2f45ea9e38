"""Detection of anomalous test failure rates by location and time."""
