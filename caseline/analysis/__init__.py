"""Read-only reports on the feeds and the stored tables."""
