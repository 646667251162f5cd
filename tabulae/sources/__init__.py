"""Reading raw tables and CSV lines; versioned Parquet tables."""
