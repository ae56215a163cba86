"""Row-level column expressions that use only Spark built-in functions."""
