"""Writers: Parquet folders, catalog tables and JDBC tables."""
