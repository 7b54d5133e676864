"""Data sinks: catalog tables, JDBC tables, file layouts and the alert log."""
