"""Where results go: Parquet tables, text and JSON-lines files, the console, topics, JDBC tables."""
