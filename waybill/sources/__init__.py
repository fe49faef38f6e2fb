"""Input tables, their configuration, and the shared storage used by jobs."""
