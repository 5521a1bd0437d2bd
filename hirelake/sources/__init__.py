"""Read input tables and files, and publish result tables."""
