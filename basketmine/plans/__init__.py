"""Jobs over the film-rating tables, each a function of ``(spark, tables_dir, ...)``."""
