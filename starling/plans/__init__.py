"""Jobs over a folder of review tables, each ``(spark, tables_dir) -> DataFrame``."""
