"""Reports on measurement volume by location and time."""
