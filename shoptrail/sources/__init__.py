"""Reading and writing: Parquet folders, catalog tables, JDBC and the ad topic."""
