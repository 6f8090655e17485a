"""Ready-made reports. Each report is a function ``(spark, tables_dir, **params) -> DataFrame``
that reads its tables with their declared schemas and returns a lazy result."""
