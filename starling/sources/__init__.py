"""Reading tables and landed files; writing Parquet outputs."""
