"""DataFrame transformations used in a load. None of them modifies a table."""
