"""Jobs that audit the topics, archive and store for data loss and data quality issues."""
