"""State and outcome reports over the fetch log.

The fetch log has one row per HTTP attempt.  Rows may arrive late in file
order, so "latest" always means latest by ``fetched_at``, ties broken by the
larger ``fetch_id``, never by position.  Bodies are wide; every operator here
that only needs the outcome reads the narrow columns, which Parquet column
pruning keeps off the wire.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.functions import urls as U

USABLE_STATUSES = ["ok", "http_error"]
FAILED_STATUSES = ["http_error", "network_error", "invalid_url"]
DONE_STATUSES = ["ok", "http_error", "invalid_url"]


def _order_key() -> F.Column:
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def latest_fetch_per_url(fetch_log: DataFrame, with_body_flag: bool = False) -> DataFrame:
    """One row per distinct url: its latest attempt and the attempt count.

    Columns: url, fetch_id, status, final_url, fetched_at, http_status, error,
    n_attempts, and ``has_body`` when ``with_body_flag``.  A single hash
    aggregate with map-side partial aggregation: each task ships at most one
    row per url it saw.  Without the flag the body column is never read.
    """
    fields = ["fetch_id", "status", "final_url", "fetched_at", "http_status", "error"]
    if with_body_flag:
        fields.append(F.col("body").isNotNull().alias("has_body"))
    latest = F.max_by(F.struct(*fields), _order_key())
    return (fetch_log.groupBy("url")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_attempts"))
            .select("url", "_l.*", "n_attempts"))


def current_pages(fetch_log: DataFrame) -> DataFrame:
    """Urls whose latest attempt is ok or http_error with a body.

    Columns: url, fetch_id, final_url.
    """
    return (latest_fetch_per_url(fetch_log, with_body_flag=True)
            .filter(F.col("status").isin(USABLE_STATUSES) & F.col("has_body"))
            .select("url", "fetch_id", "final_url"))


def route_fetches(fetched: DataFrame, on_http_error: str = "parse",
                  on_failure: str = "reject") -> DataFrame:
    """Decide for every attempt whether it is parsed or set aside.

    Adds ``route`` ('usable' or 'rejected') and ``reason``.  ok is usable;
    http_error is usable under ``parse`` and rejected under ``reject``;
    invalid_url and network_error are rejected with their status as reason;
    any other status is rejected as 'unknown_status'.  Under ``fail`` any row
    the policy would set aside raises an error when the plan runs, so nothing
    downstream is written.
    """
    if on_http_error not in ("parse", "reject", "fail"):
        raise ValueError(f"on_http_error must be parse, reject or fail: {on_http_error}")
    if on_failure not in ("reject", "fail"):
        raise ValueError(f"on_failure must be reject or fail: {on_failure}")
    status = F.col("status")
    http_usable = on_http_error == "parse"
    reason = (F.when(status == "ok", F.lit(None).cast("string"))
              .when(status == "http_error",
                    F.lit(None).cast("string") if http_usable else F.lit("http_error"))
              .when(status.isin("invalid_url", "network_error"), status)
              .otherwise(F.lit("unknown_status")))
    routed = fetched.withColumn("reason", reason).withColumn(
        "route", F.when(F.col("reason").isNull(), "usable").otherwise("rejected"))
    fatal = F.lit(False)
    if on_http_error == "fail":
        fatal = fatal | (F.col("reason") == "http_error")
    if on_failure == "fail":
        fatal = fatal | F.col("reason").isin("invalid_url", "network_error", "unknown_status")
    if on_http_error == "fail" or on_failure == "fail":
        check = F.when(fatal, F.raise_error(F.concat(
            F.lit("fetch rejected by policy: "), F.col("reason"), F.lit(" for "),
            F.coalesce(F.col("url"), F.lit("<null>")))))
        # In a filter, so that no later step can leave the check out.
        routed = routed.filter(check.cast("string").isNull())
    return routed


def run_summary(fetch_log: DataFrame) -> DataFrame:
    """Per (run_id, status): attempts and distinct url strings."""
    return (fetch_log.groupBy("run_id", "status")
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.count_distinct("url").alias("n_urls")))


def retry_queue(fetch_log: DataFrame) -> DataFrame:
    """Urls whose latest attempt is a network error, with the failure streak.

    The streak counts network_error attempts after the url's latest attempt
    of another status (all of them when there is none).  Two aggregates over
    the narrow columns, joined on url; no per-url sort.
    """
    narrow = fetch_log.select("url", "status", "error", "fetched_at", "fetch_id")
    per_url = narrow.groupBy("url").agg(
        F.max_by(F.struct("status", "error", "fetched_at"), _order_key()).alias("_l"),
        F.max(F.when(F.col("status") != "network_error", _order_key())).alias("_ok"))
    failing = per_url.filter(F.col("_l.status") == "network_error")
    counted = (narrow.filter(F.col("status") == "network_error")
               .join(failing.select("url", "_ok"), "url")
               .filter(F.col("_ok").isNull() | (_order_key() > F.col("_ok")))
               .groupBy("url").agg(F.count(F.lit(1)).alias("n_failures")))
    return (failing.join(counted, "url")
            .select("url", F.col("_l.error").alias("last_error"),
                    F.col("_l.fetched_at").alias("last_attempt"), "n_failures"))


def stale_pages(fetch_log: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """Current pages whose latest ok fetch is older than ``cutoff``.

    Without a cutoff it lies 30 days before the latest attempt of the log.  A
    page that now answers with an error page is judged by its last ok fetch;
    pages without one are left out.  Returns url, last_success.
    """
    newest = fetch_log.agg((F.max("fetched_at") - F.expr("INTERVAL '720' HOUR")).alias("limit"))
    limit = newest if cutoff is None else newest.select(F.lit(cutoff).alias("limit"))
    success = (fetch_log.filter(F.col("status") == "ok").groupBy("url")
               .agg(F.max("fetched_at").alias("last_success")))
    # One row, so every task gets it.
    old = success.join(F.broadcast(limit), F.col("last_success") < F.col("limit"))
    return old.join(current_pages(fetch_log), "url", "left_semi").select("url", "last_success")


def redirect_report(fetch_log: DataFrame) -> DataFrame:
    """Per (url, final_url) where the response came from another URL."""
    return (fetch_log.filter(F.col("final_url").isNotNull()
                             & (F.col("final_url") != F.col("url")))
            .groupBy("url", "final_url")
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.max("fetched_at").alias("last_seen")))


def host_fetch_health(fetch_log: DataFrame) -> DataFrame:
    """Per host of the requested url: attempts by outcome and the ok share."""
    host = F.coalesce(U.host_of(F.col("url")), F.lit("(invalid)"))

    def n(status: str) -> F.Column:
        return F.count(F.when(F.col("status") == status, 1)).alias(f"n_{status}")

    return (fetch_log.select(host.alias("host"), "status").groupBy("host")
            .agg(F.count(F.lit(1)).alias("n_fetches"), n("ok"), n("http_error"),
                 n("network_error"), n("invalid_url"))
            .withColumn("ok_share", F.col("n_ok") / F.col("n_fetches")))
