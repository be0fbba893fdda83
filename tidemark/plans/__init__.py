"""End-to-end jobs, one module per table, each ``job(spark, folder)``."""
