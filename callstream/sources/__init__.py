"""Where feeds come from: Parquet tables, text and JSON-lines files, sockets, topics, JDBC."""
