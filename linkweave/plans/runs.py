"""Choosing the run a run-scoped job works on when the caller names none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def busiest_run(df: DataFrame) -> str:
    """The run_id with the most rows in ``df``, ties to the later run.

    One small aggregate (one row per run) whose single answer is a scalar.
    """
    row = (df.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("run_id").desc()).first())
    if row is None:
        raise ValueError("the table holds no run")
    return row["run_id"]


def latest_runs(df: DataFrame, k: int = 2) -> list[str]:
    """The ``k`` latest run_ids of ``df``, oldest first (run_id order is time
    order)."""
    rows = (df.select("run_id").distinct().orderBy(F.col("run_id").desc())
            .limit(k).collect())
    return sorted(r["run_id"] for r in rows)
