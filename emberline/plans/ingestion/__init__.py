"""Jobs that ingest the topics into the time-series store and the archive."""
