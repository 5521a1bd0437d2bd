"""A job-vacancy warehouse on Spark that builds versioned tables and marts from captured pages."""
