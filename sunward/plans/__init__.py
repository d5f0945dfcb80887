"""DataFrame transformations that build the travel datasets and reports."""
