"""Data sources: recorded tables, topics, the schema registry and the pressure table."""
