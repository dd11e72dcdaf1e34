"""Ready-made queries. Each public query function takes ``(spark, tables_dir)`` and returns a
DataFrame; the DataFrame-level building blocks next to them take and return DataFrames."""
