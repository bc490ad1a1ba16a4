"""Table readers and writers: declared schemas, Parquet/CSV scans, stage sinks."""
