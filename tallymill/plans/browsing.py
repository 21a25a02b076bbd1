"""Jobs on an exported browser history, read from ``urls`` and ``visits``.

Periods are in UTC, with ``start`` inclusive and ``end`` exclusive. Jobs count visit rows; the
browser's own ``visit_count`` is a lifetime total and is only passed through.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull

from tallymill.functions.browser_time import to_utc_week
from tallymill.operators import browsing, sessions
from tallymill.operators.ranking import top_k, top_k_per_group
from tallymill.sources.tables import DataLocation, read_table

# Default reporting week, and default start date for "recent" visits.
WEEK_START = date(2020, 3, 14)
WEEK_END = date(2020, 3, 21)
RECENT_START = date(2020, 3, 28)


def top_domains(
    spark: SparkSession,
    data: DataLocation,
    *,
    start: date = WEEK_START,
    end: date = WEEK_END,
    top: int = 5,
) -> DataFrame:
    """Find the most visited domains in a period."""
    counts = week_domain_counts(spark, data, start=start, end=end)
    return top_k(counts, top, *browsing.domain_sort_order()).select(
        "rank", "domain", "n"
    )


def week_domain_counts(
    spark: SparkSession,
    data: DataLocation,
    *,
    start: date = WEEK_START,
    end: date = WEEK_END,
) -> DataFrame:
    """Count visits per domain in a period. URLs without a domain are grouped under null."""
    urls, visits = _read_history_tables(spark, data)
    return browsing.domain_counts(
        urls, browsing.filter_visits_between(visits, start, end)
    )


def top_domains_per_week(
    spark: SparkSession,
    data: DataLocation,
    *,
    top: int = 5,
    first_day: str = "Saturday",
) -> DataFrame:
    """Find the most visited domains for each week in the history."""
    urls, visits = _read_history_tables(spark, data)
    week_start = to_utc_week(col("visit_time"), first_day)
    counts = browsing.domain_counts(
        urls, browsing.filter_valid_time_visits(visits), week_start=week_start
    )
    ranked = top_k_per_group(counts, "week_start", top, *browsing.domain_sort_order())
    return ranked.select("week_start", "rank", "domain", "n")


def domain_week_change(
    spark: SparkSession,
    data: DataLocation,
    *,
    start: date = WEEK_START,
    end: date = WEEK_END,
) -> DataFrame:
    """Compute the period-over-period change in visits for each domain."""
    return browsing.compute_domain_growth(
        *_read_history_tables(spark, data), start, end
    )


def domain_counts_since(
    spark: SparkSession, data: DataLocation, *, start: date = RECENT_START
) -> DataFrame:
    """Count visits and distinct URL strings per domain from ``start`` onward."""
    urls, visits = _read_history_tables(spark, data)
    pages = browsing.count_page_visits(
        urls, browsing.filter_visits_between(visits, start)
    )
    return pages.groupBy("domain").agg(
        F.sum("n").alias("n"), count_distinct("url").alias("n_urls")
    )


def approx_distinct_urls(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the distinct pages visited on each domain.

    Visits are already aggregated to one row per page before the join. Counting those rows is
    cheaper than building a sketch, so the estimate is exact.
    """
    pages = browsing.count_page_visits(*_read_history_tables(spark, data))
    return pages.groupBy("domain").agg(
        F.sum("n").alias("n"), count("*").alias("estimate")
    )


def visit_log(
    spark: SparkSession,
    data: DataLocation,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """List visits with their URLs and formatted UTC timestamps, by default over all time."""
    urls, visits = _read_history_tables(spark, data)
    return browsing.build_visit_log(
        urls, browsing.filter_visits_between(visits, start, end)
    )


def url_domains(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Extract the domain of every URL."""
    return browsing.with_domain(read_table(spark, data, "urls")).select("id", "domain")


def domain_sessions(
    spark: SparkSession, data: DataLocation, *, gap: int = 1_800
) -> DataFrame:
    """Sessionize each domain's visits, reporting duration, visit count and distinct URL count."""
    return sessions.domain_sessions(*_read_history_tables(spark, data), gap)


def urls_without_domain(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List visited URLs whose domain is null, with their visit counts."""
    pages = browsing.count_page_visits(*_read_history_tables(spark, data))
    return pages.filter(isnull("domain")).select("id", "url", "n")


def history_validation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count visits that are orphaned, duplicated, or missing a timestamp or valid domain."""
    return browsing.count_export_issues(*_read_history_tables(spark, data))


def _read_history_tables(
    spark: SparkSession, data: DataLocation
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data, "urls"), read_table(spark, data, "visits")
