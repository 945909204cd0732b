"""DataFrame-to-DataFrame building blocks. Each takes and returns Spark DataFrames and keeps
its work in Spark: joins, grouping, windows and built-in column functions."""
