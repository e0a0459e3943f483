"""Profiles and checks of stored per-page link files (one link per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.functions import urls as U

# Longest link the SQL counts table can hold (VARCHAR(500)), in characters.
MAX_LINK_CHARS = 500


def trimmed_value(col: str = "value") -> F.Column:
    """The line with surrounding white space removed."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def link_scheme_breakdown(lines: DataFrame) -> DataFrame:
    """Per scheme of the trimmed line (or '(none)'): lines and distinct values."""
    value = trimmed_value()
    scheme = F.coalesce(U.scheme_of(value), F.lit("(none)"))
    return (lines.select(scheme.alias("scheme"), value.alias("v")).groupBy("scheme")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("v").alias("n_distinct")))


def link_counts_by_host(lines: DataFrame) -> DataFrame:
    """Per host of the trimmed line: lines and distinct trimmed values."""
    value = trimmed_value()
    hosted = lines.select(U.host_of(value).alias("host"), value.alias("v")) \
        .filter(F.col("host").isNotNull())
    return hosted.groupBy("host").agg(F.count(F.lit(1)).alias("n_links"),
                                      F.count_distinct("v").alias("n_distinct"))


def sample_lines(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each line with probability ``fraction``, the same ones for the same
    seed however the table is stored.

    A hash of seed, line and copy number decides, so copies of a line are drawn
    independently.
    """
    copies = lines.groupBy("file_path", "line_no", "value").agg(F.count(F.lit(1)).alias("n"))
    numbered = copies.select("file_path", "line_no", "value", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "file_path", "line_no", "copy"), F.lit(1 << 40))
    return numbered.filter(draw < int(fraction * (1 << 40))).drop("copy")


def check_lines(lines: DataFrame) -> DataFrame:
    """Every line with the first check it fails as a usable absolute link, or
    null: file_path, line_no, value, reason.

    Checks, in order: error_message (the line or the previous line of the same
    file starts with 'Fetch failed for '), blank, padded, escape_text
    (backslash, 'x', two hex digits), no_scheme, too_long (> 500 characters).
    Repeated copies of a file count once.
    """
    distinct_lines = lines.select("file_path", "line_no", "value").dropDuplicates(
        ["file_path", "line_no"])
    marker = F.col("value").startswith("Fetch failed for ")
    # The line after a marker, found by an equi-join on (file, line) rather
    # than a window, so one enormous file cannot end up sorted in one task.
    after_marker = (distinct_lines.filter(marker)
                    .select("file_path", (F.col("line_no") + 1).alias("line_no"),
                            F.lit(True).alias("_prev_marker")))
    with_prev = distinct_lines.join(after_marker, ["file_path", "line_no"], "left")
    v = F.col("value")
    reason = (F.when(marker, "error_message")
              .when(v.rlike(r"^\s*$"), "blank")
              .when(v.rlike(r"^\s|\s$"), "padded")
              .when(v.rlike(r"\\x[0-9a-fA-F]{2}"), "escape_text")
              .when(~v.rlike(U.SCHEME_PREFIX), "no_scheme")
              .when(F.char_length(v) > MAX_LINK_CHARS, "too_long"))
    reason = F.when(F.coalesce(F.col("_prev_marker"), F.lit(False)), "error_message") \
        .otherwise(reason)
    return with_prev.select("file_path", "line_no", "value", reason.alias("reason"))


def file_page_key(col: str = "file_path") -> F.Column:
    """The page key of a stored link file: the last '/'-separated segment."""
    return F.substring_index(F.col(col), "/", -1)
