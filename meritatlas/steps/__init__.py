"""DataFrame transformations used by the school jobs."""
