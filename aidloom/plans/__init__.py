"""DataFrame transformations that build the study's tables, and their dependency graph."""
