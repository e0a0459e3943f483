"""linkweave: web link analytics as Spark DataFrame jobs.

The library turns crawl data (seed lists, a fetch log with raw response bytes,
stored HTML pages, per-page link files, saved counts and the SQL counts table)
into link tables: anchors, resolved links, counts, graphs and reports.  Every
step is a DataFrame transformation, so Catalyst plans it and Spark runs it on
as many executors as the cluster has.

Layout:
  functions/  column expressions (HTML tokenizing, URL parsing, charsets)
  operators/  DataFrame -> DataFrame building blocks
  sources/    readers of tables, link files, Parquet counts and JDBC
  sinks/      writers of link files, Parquet counts, JDBC and run partitions
  plans/      whole jobs over a folder of tables, one function per job
  streaming/  Structured Streaming versions of the counting jobs
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
