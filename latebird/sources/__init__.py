"""I/O for tables, landing files and small documents on any Hadoop-compatible file system."""
