"""Readers: crawl tables, link files, saved counts and the SQL counts table."""
