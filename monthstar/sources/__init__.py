"""Sources and sinks: raw tables, the drop area, CSV files and JDBC."""
