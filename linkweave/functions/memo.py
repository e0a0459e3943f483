"""Reuse of built Column expressions within one Spark application.

Building a large expression from Python costs one JVM round trip per function
call; the tokenizer, URL and charset expressions take hundreds.  They only
refer to columns by name, so a built Column is valid for any DataFrame with
those columns and can be reused by every later query of the application.
"""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession

_BUILT: dict = {}


def by_names(builder):
    """Memoize ``builder(*names)`` per application; arguments must be
    hashable (column names, flags)."""

    @functools.wraps(builder)
    def wrapper(*args):
        spark = SparkSession.getActiveSession()
        app = spark.sparkContext.applicationId if spark is not None else None
        key = (app, builder.__module__, builder.__qualname__, args)
        if key not in _BUILT:
            _BUILT[key] = builder(*args)
        return _BUILT[key]

    return wrapper
