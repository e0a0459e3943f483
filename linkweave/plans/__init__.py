"""Whole jobs: each function takes (spark, folder, ...) and returns a DataFrame.

``folder`` holds the crawl tables as ``{name}.parquet``.  Parameters such as a
run default to a run chosen from the tables themselves (see ``runs``).
"""
