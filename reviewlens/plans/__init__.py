"""Named queries. Every query is a function ``(spark, data_dir) -> DataFrame``."""
