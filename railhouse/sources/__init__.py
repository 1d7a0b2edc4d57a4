"""Table sources and sinks: folders, the Spark catalog and JDBC databases."""
