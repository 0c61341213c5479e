"""Table scans, schema checks and table writers."""
