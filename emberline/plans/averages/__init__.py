"""Jobs that aggregate readings and alerts over event-time windows."""
