"""Jobs over the stored per-page link files (table link_lines: one row per
line, with the file it came from and its line number)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.functions import urls as U
from linkweave.operators import linkfiles as LF
from linkweave.operators.counts import count_links, link_count_histogram as histogram
from linkweave.operators.counts import union_links as union_all
from linkweave.plans.pages import standard_links
from linkweave.session import scratch_path
from linkweave.sinks.counts import write_counts_parquet
from linkweave.sinks.linkfiles import file_name_for, write_link_lines as write_lines
from linkweave.sources.linkfiles import read_link_files_numbered, read_link_lines as read_lines
from linkweave.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_lines")


def link_count_from_link_files(spark: SparkSession, folder: str,
                               output: str | None = None) -> DataFrame:
    """Counting stage: occurrences of every exact line value of the link files.

    Every line counts, blank lines and error-message lines included, and a
    file stored twice counts twice.  The counts are saved as Parquet (link
    string, count bigint) under ``output`` (a new folder below the checkpoint
    folder when not given) and read back from there.
    """
    counts = count_links(_lines(spark, folder), "value")
    target = output or scratch_path(spark, "link-counts")
    write_counts_parquet(counts, target, mode="error")
    return spark.read.parquet(target)


def link_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct line values occur once, twice, and so on."""
    return histogram(count_links(_lines(spark, folder), "value"))


def link_scheme_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and distinct values per URL scheme of the trimmed line."""
    return LF.link_scheme_breakdown(_lines(spark, folder))


def link_counts_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and distinct values per target host."""
    return LF.link_counts_by_host(_lines(spark, folder))


def link_file_bad_lines(spark: SparkSession, folder: str,
                        quarantine: str | None = None) -> DataFrame:
    """Lines that are not usable absolute links, with the reason.

    All lines are checked once and written under ``quarantine`` (or a new folder
    below the checkpoint folder): failing ones to ``check=failed``, which is read
    back, the others to ``check=passed`` for counting.
    """
    checked = LF.check_lines(_lines(spark, folder)).withColumn(
        "check", F.when(F.col("reason").isNull(), "passed").otherwise("failed"))
    target = quarantine or scratch_path(spark, "checked-lines")
    checked.write.mode("errorifexists").partitionBy("check").parquet(target)
    return spark.read.schema(checked.schema).parquet(target).filter(F.col("check") == "failed").drop("check")


def approx_distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct trimmed links per target host.

    HyperLogLog sketches (DataSketches, lgK 14: about 0.8% standard error,
    exact-looking for small hosts) are built per task and merged, so the
    estimate costs one pass and no shuffle of the values themselves.
    """
    value = LF.trimmed_value()
    hosted = (_lines(spark, folder)
              .select(U.host_of(value).alias("host"), value.alias("v"))
              .filter(F.col("host").isNotNull()))
    return (hosted.groupBy("host")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", 14)).cast("double")
                 .alias("n_distinct_est")))


def approx_top_links(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter line values in one bounded-memory pass.

    A frequent-items sketch tracking 10,000 items per task bounds the count
    error at a small fraction of a percent of N; values estimated at 0.75% of
    N or more are reported, which includes every value at 1% and excludes
    every value under 0.5%.
    """
    sketch = _lines(spark, folder).agg(F.expr("approx_top_k(value, 200, 10000)").alias("top"),
                                       F.count(F.lit(1)).alias("n"))
    items = sketch.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("link"), F.col("t.count").cast("double").alias("est_count"))
    return items.filter(F.col("est_count") >= 0.0075 * F.col("n")).drop("n")


def sample_links(spark: SparkSession, folder: str, fraction: float = 0.01,
                 seed: int = 20240101) -> DataFrame:
    """A repeatable sample of link file lines, each kept with probability
    ``fraction``."""
    return LF.sample_lines(_lines(spark, folder), fraction, seed)


def read_link_lines(spark: SparkSession, folder: str, export: str | None = None) -> DataFrame:
    """Scan a folder of plain-text link files.

    The stored lines are first exported as one text file per stored file
    (``export`` or a new folder below the checkpoint folder); the scan then
    reads that folder back, one row per line.
    """
    lines = _lines(spark, folder).dropDuplicates(["file_path", "line_no"])
    target = export or scratch_path(spark, "link-files")
    write_lines(lines.select(F.col("file_path").alias("page_key"),
                             F.col("line_no").alias("pos"), F.col("value").alias("link")),
                target)
    return read_lines(spark, target)


def write_link_lines(spark: SparkSession, folder: str, export: str | None = None,
                     set_aside: str | None = None) -> DataFrame:
    """Export each page's links as a file named by its page key, read back.

    Returns page_key, pos, link of every written line.  Values with a line
    break can't be written and go to the table ``set_aside`` with their reason.
    """
    lines = _lines(spark, folder).dropDuplicates(["file_path", "line_no"])
    keyed = lines.select(LF.file_page_key("file_path").alias("page_key"),
                         F.col("line_no").alias("pos"), F.col("value").alias("link"))
    target = export or scratch_path(spark, "page-files")
    write_lines(keyed, target).write.mode("errorifexists").parquet(
        set_aside or scratch_path(spark, "lines-set-aside"))
    names = _lines(spark, folder).select(LF.file_page_key("file_path").alias("page_key")).distinct()
    named = names.select("page_key", file_name_for(F.col("page_key")).alias("file"))
    back = read_link_files_numbered(spark, target)
    return back.join(named, "file").select("page_key", "pos", "link")


def union_links(spark: SparkSession, folder: str) -> DataFrame:
    """UNION ALL of the link file lines and the standard links of the pages."""
    return union_all(spark, [_lines(spark, folder).select(F.col("value").alias("link")),
                             standard_links(read_table(spark, folder, "pages"))])


# Reference SQL (DuckDB, tables registered as views by name) for tests.
_TRIMMED_SQL = "regexp_replace(value, '^\\s+|\\s+$', '', 'g')"

LINK_COUNT_FROM_LINK_FILES_SQL = """
SELECT value AS link, count(*) AS count FROM link_lines GROUP BY value
"""

LINK_COUNT_HISTOGRAM_SQL = """
SELECT count, count(*) AS n_links
FROM (SELECT value, count(*) AS count FROM link_lines GROUP BY value) GROUP BY count
"""

LINK_SCHEME_BREAKDOWN_SQL = f"""
SELECT coalesce(nullif(lower(regexp_extract(v, '^([a-zA-Z][a-zA-Z0-9+.\\-]*):', 1)), ''),
                '(none)') AS scheme,
       count(*) AS n_lines, count(DISTINCT v) AS n_distinct
FROM (SELECT {_TRIMMED_SQL} AS v FROM link_lines) GROUP BY 1
"""

LINK_COUNTS_BY_HOST_SQL = f"""
SELECT host, count(*) AS n_links, count(DISTINCT v) AS n_distinct FROM (
  SELECT v, nullif(lower(regexp_replace(regexp_replace(regexp_extract(v,
           '^[hH][tT][tT][pP][sS]?://([^/?#]*)', 1), '^.*@', ''), ':[^:]*$', '')), '') AS host
  FROM (SELECT {_TRIMMED_SQL} AS v FROM link_lines))
WHERE host IS NOT NULL GROUP BY host
"""

LINK_FILE_BAD_LINES_SQL = """
WITH l AS (SELECT DISTINCT file_path, line_no, value FROM link_lines),
m AS (SELECT file_path, line_no + 1 AS line_no FROM l WHERE starts_with(value, 'Fetch failed for '))
SELECT * FROM (
  SELECT l.file_path, l.line_no, l.value,
         CASE WHEN starts_with(l.value, 'Fetch failed for ') OR m.line_no IS NOT NULL
                THEN 'error_message'
              WHEN regexp_matches(l.value, '^\\s*$') THEN 'blank'
              WHEN regexp_matches(l.value, '^\\s|\\s$') THEN 'padded'
              WHEN regexp_matches(l.value, '\\\\x[0-9a-fA-F]{2}') THEN 'escape_text'
              WHEN NOT regexp_matches(l.value, '^[a-zA-Z][a-zA-Z0-9+.\\-]*:') THEN 'no_scheme'
              WHEN length(l.value) > 500 THEN 'too_long' END AS reason
  FROM l LEFT JOIN m ON m.file_path = l.file_path AND m.line_no = l.line_no)
WHERE reason IS NOT NULL
"""

READ_LINK_LINES_SQL = """
SELECT value AS link FROM (SELECT DISTINCT file_path, line_no, value FROM link_lines)
"""

WRITE_LINK_LINES_SQL = """
SELECT regexp_extract(file_path, '([^/]*)$', 1) AS page_key, line_no AS pos, value AS link
FROM (SELECT DISTINCT file_path, line_no, value FROM link_lines)
WHERE NOT regexp_matches(value, '[\\r\\n]')
"""
