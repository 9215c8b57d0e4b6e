"""Sources and sinks for any storage Spark supports: local files, HDFS or an object store."""
