"""DataFrame transformations: the joins, aggregations and window operations used by the jobs."""
