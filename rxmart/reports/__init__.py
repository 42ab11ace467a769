"""Reports and previews, read from stored tables."""
