"""peakstats: peak-finding analytics over time-stamped epidemic reports and social posts.

The library is organised in layers that each build on plain Spark DataFrames:

* ``sources``   - declared schemas and readers for the report tables, raw delimited files and feeds
* ``functions`` - column expressions: date parsing, validity checks, ratios, text normalisation
* ``operators`` - reusable DataFrame operators: top rows per group, latest row per key,
  period-over-period changes, calendar gaps, rolling sums, connected components
* ``plans``     - the ready-made queries, one function per query taking ``(spark, tables_dir)``
* ``sinks``     - text, document and partitioned-table writers
* ``streaming`` - Structured Streaming versions of the queries that run continuously
* ``models``    - Spark ML jobs (sentiment, forecasting, clustering, waves) over the same tables
* ``jobs``      - command-line batch jobs that read an input path and write their result
* ``catalog``   - every ready-made query by name
"""

__version__ = "0.1.0"
