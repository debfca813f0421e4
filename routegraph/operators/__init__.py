"""DataFrame transformations that run in a fixed number of passes."""
