"""Reading inputs and writing stored tables: Parquet, CSV and JDBC."""
