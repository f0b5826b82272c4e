"""Jobs over a folder of input tables: each takes ``(spark, tables_dir, ...)`` and returns a
lazy DataFrame (``run_*`` functions return every report of a job at once)."""
