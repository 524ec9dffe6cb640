"""Storage for output and intermediate tables, as Parquet directories on any file system Spark supports."""
