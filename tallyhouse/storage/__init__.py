"""Storage layer: Parquet tables on any Hadoop-compatible file system."""
