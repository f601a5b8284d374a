"""DataFrame-to-DataFrame operators: bars, staging, analytics, quality,
incremental loads, row history, set operations, graphs and models."""
