"""Load raw objects into the star-schema lake."""
