"""Job over the scheduler's task outcomes (task_runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators.edges import usable_fetches
from linkweave.sinks.jdbc import rejection_reason
from linkweave.sources.tables import read_table


def task_outcome(task_runs: DataFrame) -> DataFrame:
    """Per (run_id, task): tasks by status (exact values), first start and
    last non-null finish.  Repeated rows count again."""
    def n(status: str) -> F.Column:
        return F.count(F.when(F.col("status") == status, 1)).alias(f"n_{status.lower()}")

    return task_runs.groupBy("run_id", "task").agg(
        n("Success"), n("Error"), n("Unknown"),
        F.min("started_at").alias("first_started"),
        F.max("finished_at").alias("last_finished"))


def task_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the scheduled tasks of every run ended."""
    return task_outcome(read_table(spark, folder, "task_runs"))


def silent_failures(task_runs: DataFrame, fetch_log: DataFrame, saved: DataFrame,
                    table: DataFrame) -> DataFrame:
    """Tasks that reported success but left no result, with how much is missing.

    Extraction: its page was never received (1).  Saving: its run has no saved
    counts (1).  DBUpload: saved rows of its run that the SQL table could hold
    but doesn't.  Returns task_run_id, run_id, task, target, n_missing.
    """
    done = task_runs.filter(F.col("status") == "Success").select("task_run_id", "run_id", "task", "target")
    received = usable_fetches(fetch_log).select("run_id", F.col("url").alias("target")).distinct()
    one = F.lit(1).cast("long").alias("n_missing")
    not_received = (done.filter(F.col("task") == "Extraction")
                    .join(received, ["run_id", "target"], "left_anti").select(*done.columns, one))
    not_saved = (done.filter(F.col("task") == "Saving")
                 .join(saved.select("run_id").distinct(), "run_id", "left_anti").select(*done.columns, one))
    loadable = saved.filter(rejection_reason().isNull()).select("run_id", "link", F.col("count").cast("long")).distinct()
    missing = (loadable.join(table.select("link", F.col("count").cast("long")).distinct(), ["link", "count"], "left_anti")
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_missing")))
    not_loaded = done.filter(F.col("task") == "DBUpload").join(missing, "run_id").select(*done.columns, "n_missing")
    return not_received.unionByName(not_saved).unionByName(not_loaded)


def silent_failure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks that reported success without a result in the tables."""
    return silent_failures(*(read_table(spark, folder, name)
                             for name in ("task_runs", "fetch_log", "saved_counts", "counted_links")))


# Reference SQL (DuckDB, tables registered as views by name) for tests.
SILENT_FAILURE_AUDIT_SQL = """
WITH checked AS (
  SELECT task_run_id, run_id, task, target, CASE task
    WHEN 'Extraction' THEN CASE WHEN EXISTS (
      SELECT 1 FROM fetch_log f WHERE f.run_id = t.run_id AND f.url = t.target
        AND f.status IN ('ok', 'http_error') AND f.body IS NOT NULL) THEN 0 ELSE 1 END
    WHEN 'Saving' THEN CASE WHEN EXISTS (SELECT 1 FROM saved_counts s WHERE s.run_id = t.run_id) THEN 0 ELSE 1 END
    WHEN 'DBUpload' THEN (
      SELECT count(*) FROM (SELECT DISTINCT run_id, link, count FROM saved_counts
                            WHERE length(link) <= 500 AND count BETWEEN -2147483648 AND 2147483647) s
      WHERE s.run_id = t.run_id AND (s.link, s.count) NOT IN (
        SELECT (link, count) FROM counted_links WHERE link IS NOT NULL AND count IS NOT NULL))
    ELSE 0 END AS n_missing
  FROM task_runs t WHERE status = 'Success')
SELECT * FROM checked WHERE n_missing > 0
"""

TASK_OUTCOME_REPORT_SQL = """
SELECT run_id, task,
       count(*) FILTER (WHERE status = 'Success') AS n_success,
       count(*) FILTER (WHERE status = 'Error') AS n_error,
       count(*) FILTER (WHERE status = 'Unknown') AS n_unknown,
       min(started_at) AS first_started, max(finished_at) AS last_finished
FROM task_runs GROUP BY run_id, task
"""
