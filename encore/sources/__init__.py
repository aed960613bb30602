"""Sources and sinks: raw feeds, CSV files, JDBC databases and the versioned table store."""
