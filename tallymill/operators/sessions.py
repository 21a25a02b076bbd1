"""Sessionize visits per domain without sorting individual visits.

Visits are bucketed into time slots as long as the inactivity gap, so session boundaries only fall
between slots. The window that detects them sees one row per slot, even for high-traffic domains.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lag, struct, when

from tallymill.functions.browser_time import to_unix_seconds
from tallymill.operators.browsing import filter_valid_time_visits, with_domain
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize


def domain_sessions(urls: DataFrame, visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Split each domain's visits into sessions wherever inactivity exceeds ``gap_seconds``.

    Returns ``(domain, started_at, duration_s, n, n_urls)``.
    """
    if gap_seconds < 1:
        raise ValueError(f"the gap must be at least 1 second, not {gap_seconds}")
    valid_visits = filter_valid_time_visits(visits).withColumn(
        "second", to_unix_seconds(col("visit_time"))
    )
    pages = valid_visits.groupBy(
        col("url").alias("id"), expr(f"second div {gap_seconds} AS slot")
    ).agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        count("*").alias("n"),
    )
    # Wrap the join key in a struct so that null domains still match.
    pages = pages.join(with_domain(urls), "id").withColumn(
        "key", struct("domain", "slot")
    )
    pages = materialize(pages.select("key", "url", "first", "last", "n"), "page-slots")

    domain_window = Window.partitionBy("key.domain").orderBy("key.slot")
    is_same_session = col("first") - lag("last").over(domain_window) <= gap_seconds
    slots = (
        pages.groupBy("key")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opening", when(is_same_session, None).otherwise(col("first")))
        .select("key", F.max("opening").over(domain_window).alias("start"))
    )
    sessions = lookup_join(pages, materialize(slots, "session-slots"), "key")
    sessions = sessions.groupBy("key.domain", "start").agg(
        F.max("last").alias("end"),
        F.sum("n").alias("n"),
        count_distinct("url").alias("n_urls"),
    )
    time_exprs = "timestamp_seconds(start) AS started_at", "end - start AS duration_s"
    return sessions.selectExpr("domain", *time_exprs, "n", "n_urls")
