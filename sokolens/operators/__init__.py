"""DataFrame transformations that build report datasets from stored pages, and their shared helpers."""
