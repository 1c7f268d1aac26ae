"""Jobs and named queries, each a function returning a DataFrame plan."""
