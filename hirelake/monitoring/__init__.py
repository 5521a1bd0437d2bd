"""Pipeline monitoring: collector logs, load volumes and data quality."""
