"""DataFrame transformations that make up the sourcing pipeline."""
