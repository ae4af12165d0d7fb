"""DataFrame transformations that are independent of paths, topics and tables."""
