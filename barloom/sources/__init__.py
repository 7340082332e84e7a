"""I/O for input tables, date-partitioned Parquet tables, the catalog and JDBC."""
