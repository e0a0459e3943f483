"""Writers: per-page link files, Parquet counts, run partitions, JDBC tables."""
