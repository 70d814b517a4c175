"""DataFrame-to-DataFrame transformations, independent of the input storage layer."""
