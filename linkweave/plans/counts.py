"""Jobs over saved per-run counts (saved_counts) and the SQL counts table as
loaded (counted_links)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import counts as C
from linkweave.operators import sqltable as S
from linkweave.plans.runs import busiest_run, latest_runs
from linkweave.session import scratch_path
from linkweave.sinks import jdbc as J
from linkweave.sinks.counts import write_counts_parquet as write_parquet
from linkweave.sinks.runs import RunStore
from linkweave.sources.tables import read_table

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def _saved(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_counts")


def _table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "counted_links")


def _run(saved: DataFrame, run_id: str | None) -> str:
    return run_id or busiest_run(saved)


def private_database_url(name: str = "counts") -> str:
    """An in-memory Derby database that lives only inside this Spark
    application's JVM: a SQL table no other process can reach."""
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:10]};create=true"


def connection_properties(url: str, properties: dict[str, str] | None = None) -> dict[str, str]:
    """``properties`` (user, password, driver), with the driver of a private
    database filled in."""
    default = {"driver": DERBY_DRIVER} if url.startswith("jdbc:derby") else {}
    return default | (properties or {})


def counts_database(spark: SparkSession, folder: str, url: str | None, table: str,
                     properties: dict[str, str] | None) -> tuple[str, dict[str, str]]:
    """The database of the SQL table and its connection properties: the one at
    ``url`` as it is, or else a private one filled with counted_links."""
    target = url or private_database_url()
    props = connection_properties(target, properties)
    if url is None:
        J.fill_table(_table(spark, folder), target, table, props)
    return target, props


def cast_counts(spark: SparkSession, folder: str, run_id: str | None = None,
                count_type: str = "int") -> DataFrame:
    """One run's saved rows typed for the SQL table: link string, count int."""
    saved = _saved(spark, folder)
    return C.cast_counts(saved.filter(F.col("run_id") == _run(saved, run_id)), count_type)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the SQL counts table, repeats and nulls included."""
    return C.count_rows(_table(spark, folder))


def top_links(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The documented check: table rows by count descending, first ten."""
    return C.top_links(_table(spark, folder), k)


def preview_counts(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """A handful of rows of the SQL counts table."""
    return C.preview_counts(_table(spark, folder), n)


def diff_counts(spark: SparkSession, folder: str, run_id: str | None = None,
                distinct: bool = True) -> DataFrame:
    """Saved rows of a run that are missing from the SQL table."""
    saved = _saved(spark, folder)
    expected = (saved.filter(F.col("run_id") == _run(saved, run_id))
                .select("link", F.col("count").cast("long")))
    actual = _table(spark, folder).select("link", F.col("count").cast("long"))
    return C.diff_counts(expected, actual, distinct)


def sql_duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the append-only SQL table present more than once."""
    return S.sql_duplicate_loads(_table(spark, folder))


def reconcile_parquet_and_sql(spark: SparkSession, folder: str,
                              run_id: str | None = None) -> DataFrame:
    """Rows one side (a run's Parquet counts or the SQL table) has more often."""
    saved = _saved(spark, folder)
    parquet_side = saved.filter(F.col("run_id") == _run(saved, run_id))
    return S.reconcile(parquet_side, _table(spark, folder))


def oversized_link_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Saved rows the SQL table cannot hold, with the reason."""
    return S.oversized_link_quarantine(_saved(spark, folder))


def counts_delta_between_runs(spark: SparkSession, folder: str,
                              run_1: str | None = None, run_2: str | None = None) -> DataFrame:
    """What appeared, vanished or changed between two runs' saved counts
    (default: the two latest runs)."""
    saved = _saved(spark, folder)
    if run_1 is None or run_2 is None:
        run_1, run_2 = latest_runs(saved, 2)
    return S.counts_delta(saved, run_1, run_2)


def merge_link_counts(spark: SparkSession, folder: str, run_id: str | None = None,
                      table_path: str | None = None) -> DataFrame:
    """Upsert a run's counts into a cumulative per-link table.

    The cumulative table is a Parquet folder with a ledger of merged run_ids
    beside it.  Merging writes a new version of the table and then the
    ledger; a run already in the ledger is skipped, so merging it again
    changes nothing.  Returns the table after the merge.
    """
    saved = _saved(spark, folder)
    run = _run(saved, run_id)
    root = table_path or scratch_path(spark, "cumulative")
    start = S.cumulative_from_table(_table(spark, folder))
    return merge_run_into(spark, root, start, saved, run)


def merge_run_into(spark: SparkSession, root: str, initial: DataFrame, saved: DataFrame,
                   run: str) -> DataFrame:
    """Merge ``run`` of ``saved`` into the cumulative table under ``root``.

    Only the ledger says which table is current, and a table is written to a
    new folder before the ledger names it, so a stop at any point leaves the
    last merge as it was and a rerun merges once.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/merged_runs")
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    columns = "run_id string, version int, folder string"
    ledger = spark.read.schema(columns).parquet(f"{root}/merged_runs") if exists else None
    latest = ledger.orderBy(F.desc("version")).first() if exists else None
    current = spark.read.parquet(f"{root}/{latest.folder}") if latest else initial
    if latest and not ledger.filter(F.col("run_id") == run).isEmpty():
        return current
    version = latest.version + 1 if latest else 1
    name = f"table/{version}-{uuid.uuid4().hex[:12]}"
    S.merge_counts(current, S.run_counts(saved, run)).write.parquet(f"{root}/{name}")
    spark.createDataFrame([(run, version, name)], columns).write.mode("append").parquet(f"{root}/merged_runs")
    return spark.read.parquet(f"{root}/{name}")


def write_counts_parquet(spark: SparkSession, folder: str, run_id: str | None = None,
                         target: str | None = None) -> DataFrame:
    """Write all saved rows to a new Parquet folder, append one run again,
    and read the folder back.  A second write in error mode must fail and
    leave the folder as it was."""
    saved = _saved(spark, folder).select("run_id", "link", "count")
    run = _run(saved, run_id)
    path = target or scratch_path(spark, "saved-counts")
    write_parquet(saved, path, mode="error")
    try:
        write_parquet(saved, path, mode="error")
    except Exception as err:
        if "already exists" not in str(err).lower() and "PATH_ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError("error mode overwrote an existing folder")
    write_parquet(saved.filter(F.col("run_id") == run), path, mode="append")
    return spark.read.parquet(path)


def read_counts_parquet(spark: SparkSession, folder: str, run_id: str | None = None,
                        root: str | None = None) -> DataFrame:
    """One run's saved counts from a Parquet folder partitioned by run.

    The saved rows are first stored under ``root`` (a new folder below the
    checkpoint folder when not given) partitioned by run_id; the read then
    opens the run's folder only.
    """
    saved = _saved(spark, folder)
    run = _run(saved, run_id)
    runs = RunStore(spark, root or scratch_path(spark, "counts-by-run"))
    runs.write(saved.select("link", "count", "run_id"))
    return runs.read([run]).select("link", F.col("count").cast("long"))


def write_counts_jdbc(spark: SparkSession, folder: str, url: str | None = None,
                      table: str = "link_counts", quarantine: str | None = None,
                      properties: dict[str, str] | None = None, load_id: str | None = None) -> DataFrame:
    """Append all saved rows to an empty SQL table ``link VARCHAR(500), count
    INT``, rejected rows to a quarantine folder; read the table back.

    ``load_id`` names the load: loading again under the same id adds nothing.
    Without it each call is a load of its own, and in either case a repeated
    task adds no row twice.
    """
    target = url or private_database_url()
    props = connection_properties(target, properties)
    rejected = J.append_once(_saved(spark, folder).select("link", "count"), target, table,
                             load_id or f"saved-{uuid.uuid4().hex}", props)
    rejected.write.mode("errorifexists").parquet(quarantine or scratch_path(spark, "rejected"))
    return J.read_counts(spark, target, table, props).select("link", "count")


def read_counts_jdbc(spark: SparkSession, folder: str, url: str | None = None,
                     table: str = "counted_links", num_partitions: int = 4,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Scan the SQL counts table in parallel.

    With ``url`` the table there is read and nothing is written.  Without it the
    rows of counted_links stand for the table, in a private database.
    """
    target, props = counts_database(spark, folder, url, table, properties)
    return J.read_counts(spark, target, table, props, num_partitions).select("link", "count")


def load_counts_to_sql(spark: SparkSession, folder: str, run_id: str | None = None,
                       url: str | None = None, table: str = "counted_links",
                       quarantine: str | None = None,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Upload stage: append one run's saved counts to the SQL table.

    The run's rows (repeats kept) are appended exactly once under load id
    ``run-{run}`` to the table at ``url``, which is created if missing and
    otherwise only added to; loading the same run again adds nothing.  Without
    ``url`` the table is a private one that starts as counted_links.  Rejected
    rows go to a quarantine folder with their reason.  Returns the whole table
    after the load.
    """
    saved = _saved(spark, folder)
    run = _run(saved, run_id)
    target, props = counts_database(spark, folder, url, table, properties)
    rows = saved.filter(F.col("run_id") == run).select("link", "count")
    rejected = J.append_once(rows, target, table, f"run-{run}", props)
    rejected.write.mode("errorifexists").parquet(quarantine or scratch_path(spark, "rejected"))
    return J.read_counts(spark, target, table, props).select("link", "count")


# Reference SQL (DuckDB, tables registered as views by name) for tests.  The
# run is the one with the most saved rows, ties to the later run.
_BUSIEST_SAVED_RUN_SQL = ("(SELECT run_id FROM saved_counts GROUP BY run_id "
                          "ORDER BY count(*) DESC, run_id DESC LIMIT 1)")
_RUN_ROWS_SQL = f"(SELECT link, count FROM saved_counts WHERE run_id = {_BUSIEST_SAVED_RUN_SQL})"

COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM counted_links"

TOP_LINKS_SQL = """
SELECT row_number() OVER (ORDER BY count DESC NULLS LAST, link ASC NULLS LAST) AS rank, link, count
FROM counted_links ORDER BY count DESC NULLS LAST, link ASC NULLS LAST LIMIT 10
"""

SQL_DUPLICATE_LOADS_SQL = """
SELECT link, count, count(*) AS n_copies FROM counted_links
GROUP BY link, count HAVING count(*) >= 2
"""

OVERSIZED_LINK_QUARANTINE_SQL = """
SELECT run_id, link, count,
       CASE WHEN link IS NULL THEN 'null_link'
            WHEN length(link) > 500 THEN 'too_long'
            WHEN count IS NULL THEN 'null_count'
            ELSE 'count_range' END AS reason,
       length(link) AS link_length
FROM saved_counts
WHERE link IS NULL OR length(link) > 500 OR count IS NULL
   OR count < -2147483648 OR count > 2147483647
"""

CAST_COUNTS_SQL = f"SELECT link, CAST(count AS INTEGER) AS count FROM {_RUN_ROWS_SQL}"

DIFF_COUNTS_SQL = f"""
SELECT link, CAST(count AS BIGINT) AS count FROM {_RUN_ROWS_SQL}
EXCEPT
SELECT link, CAST(count AS BIGINT) FROM counted_links
"""

RECONCILE_PARQUET_AND_SQL_SQL = f"""
WITH p AS (SELECT link, CAST(count AS BIGINT) AS count, count(*) AS n FROM {_RUN_ROWS_SQL}
           GROUP BY ALL),
     s AS (SELECT link, CAST(count AS BIGINT) AS count, count(*) AS n FROM counted_links
           GROUP BY ALL)
SELECT coalesce(p.link, s.link) AS link, coalesce(p.count, s.count) AS count,
       coalesce(p.n, 0) AS n_parquet, coalesce(s.n, 0) AS n_sql,
       CASE WHEN coalesce(p.n, 0) > coalesce(s.n, 0) THEN 'parquet' ELSE 'sql' END AS side
FROM p FULL OUTER JOIN s ON p.link IS NOT DISTINCT FROM s.link
                        AND p.count IS NOT DISTINCT FROM s.count
WHERE coalesce(p.n, 0) <> coalesce(s.n, 0)
"""

COUNTS_DELTA_BETWEEN_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM saved_counts ORDER BY run_id DESC LIMIT 2),
r AS (SELECT min(run_id) AS r1, max(run_id) AS r2 FROM runs),
rows AS (SELECT DISTINCT run_id, link, count FROM saved_counts, r
         WHERE run_id IN (r.r1, r.r2))
SELECT link,
       CAST(coalesce(sum(count) FILTER (WHERE run_id = (SELECT r1 FROM r)), 0) AS BIGINT) AS count_1,
       CAST(coalesce(sum(count) FILTER (WHERE run_id = (SELECT r2 FROM r)), 0) AS BIGINT) AS count_2,
       CAST(coalesce(sum(count) FILTER (WHERE run_id = (SELECT r2 FROM r)), 0)
            - coalesce(sum(count) FILTER (WHERE run_id = (SELECT r1 FROM r)), 0) AS BIGINT) AS delta
FROM rows GROUP BY link
"""

MERGE_LINK_COUNTS_SQL = f"""
WITH cum AS (SELECT link, coalesce(sum(count), 0) AS count FROM counted_links
             WHERE link IS NOT NULL GROUP BY link),
inc AS (SELECT link, sum(count) AS count FROM (
          SELECT DISTINCT link, count FROM saved_counts
          WHERE run_id = {_BUSIEST_SAVED_RUN_SQL}) GROUP BY link)
SELECT link, CAST(sum(count) AS BIGINT) AS count
FROM (SELECT * FROM cum UNION ALL SELECT * FROM inc) GROUP BY link
"""

READ_COUNTS_PARQUET_SQL = f"SELECT link, count FROM {_RUN_ROWS_SQL}"

WRITE_COUNTS_PARQUET_SQL = f"""
SELECT run_id, link, count FROM saved_counts
UNION ALL
SELECT run_id, link, count FROM saved_counts WHERE run_id = {_BUSIEST_SAVED_RUN_SQL}
"""

_LOADABLE_SQL = ("link IS NOT NULL AND length(link) <= 500 AND count IS NOT NULL "
                 "AND count BETWEEN -2147483648 AND 2147483647")

WRITE_COUNTS_JDBC_SQL = f"""
SELECT link, CAST(count AS INTEGER) AS count FROM saved_counts WHERE {_LOADABLE_SQL}
"""

READ_COUNTS_JDBC_SQL = "SELECT link, count FROM counted_links"

LOAD_COUNTS_TO_SQL_SQL = f"""
SELECT link, count FROM counted_links
UNION ALL
SELECT link, CAST(count AS INTEGER) FROM {_RUN_ROWS_SQL} WHERE {_LOADABLE_SQL}
"""

STREAM_COUNTS_UPSERT_SQL = """
SELECT link, CAST(sum(count) AS BIGINT) AS count
FROM (SELECT DISTINCT run_id, link, count FROM saved_counts) GROUP BY link
"""
