"""Writers: month-partitioned Parquet, versioned tables, metrics, JSON exports."""
