"""Analyze browser history in ``urls(id, url, visit_count)`` and ``visits(id, url, visit_time)``.

``visits.url`` is a foreign key to ``urls.id``. Traffic is skewed toward a few pages, so visits are
aggregated per page before joining to ``urls``. This reduces a hot key from millions of rows to one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    try_divide,
    when,
)

from tallymill.functions.browser_time import (
    is_valid_browser_time,
    to_browser_time,
    format_utc_timestamp,
)
from tallymill.functions.urls import extract_domain
from tallymill.operators.joins import lookup_join


def filter_visits_between(
    visits: DataFrame, start: date | None, end: date | None = None
) -> DataFrame:
    """Return the visits in ``[start, end)``. Pass None to leave either side unbounded.

    The bounds are converted instead of the column to allow predicate pushdown.
    """
    if start is not None:
        visits = visits.filter(col("visit_time") >= to_browser_time(start))
    if end is not None:
        visits = visits.filter(col("visit_time") < to_browser_time(end))
    return visits


def filter_valid_time_visits(visits: DataFrame) -> DataFrame:
    """Return the visits whose ``visit_time`` converts to a valid timestamp."""
    return visits.filter(is_valid_browser_time(col("visit_time")))


def with_domain(urls: DataFrame) -> DataFrame:
    """Add a ``domain`` column, which is null for URLs without a domain."""
    return urls.withColumn("domain", extract_domain(col("url")))


def build_visit_log(urls: DataFrame, visits: DataFrame) -> DataFrame:
    """Return ``(visit_id, url, visit_count, visited_at)`` for each visit to a known URL."""
    visit_times = visits.select(
        col("id").alias("visit_id"), col("url").alias("page_id"), "visit_time"
    )
    visit_log = lookup_join(
        visit_times, urls.withColumnRenamed("id", "page_id"), "page_id"
    )
    return visit_log.select(
        "visit_id",
        "url",
        "visit_count",
        format_utc_timestamp(col("visit_time")).alias("visited_at"),
    )


def count_page_visits(
    urls: DataFrame, visits: DataFrame, **periods: Column
) -> DataFrame:
    """Count visits per known page, returning ``(*periods, id, url, domain, n)``.

    ``periods`` maps column names to grouping expressions over ``visits``, such as the visit date.
    """
    period_cols = [period.alias(name) for name, period in periods.items()]
    counts = visits.groupBy(*period_cols, col("url").alias("id")).agg(
        count("*").alias("n")
    )
    return counts.join(with_domain(urls), "id").select(
        *periods, "id", "url", "domain", "n"
    )


def domain_counts(urls: DataFrame, visits: DataFrame, **periods: Column) -> DataFrame:
    """Count visits as ``(*periods, domain, n)``. URLs without a domain are grouped under null."""
    page_counts = count_page_visits(urls, visits, **periods)
    return page_counts.groupBy(*periods, "domain").agg(F.sum("n").alias("n"))


def domain_sort_order() -> tuple[Column, Column]:
    """Return sort keys for domain counts: ``n``, then ``domain``, both descending, nulls last."""
    return desc("n"), desc_nulls_last("domain")


def compute_domain_growth(
    urls: DataFrame, visits: DataFrame, start: date, end: date
) -> DataFrame:
    """Return ``(domain, n_before, n, growth)`` relative to the previous period of equal length."""
    visit_time = col("visit_time")
    start_time = to_browser_time(start)
    end_time = to_browser_time(end)
    visits_in_range = visits.filter(
        (visit_time >= start_time - (end_time - start_time)) & (visit_time < end_time)
    )
    page_counts = count_page_visits(
        urls, visits_in_range, current=visit_time >= start_time
    )
    counts = page_counts.groupBy("domain").agg(
        _sum_where(~col("current"), "n").alias("n_before"),
        _sum_where(col("current"), "n").alias("n"),
    )
    return counts.withColumn(
        "growth", try_divide(col("n") - col("n_before"), "n_before")
    )


def count_export_issues(urls: DataFrame, visits: DataFrame) -> DataFrame:
    """Count visits per data quality issue as ``(problem, n)``. A visit can have several issues."""
    page_stats = (
        visits.groupBy(col("url").alias("id"), "visit_time")
        .agg(count("*").alias("copies"))
        .groupBy("id")
        .agg(
            F.sum("copies").alias("n"),
            _sum_where(col("visit_time") <= 0, "copies").alias("unset"),
            F.sum(col("copies") - 1).alias("repeats"),
        )
    )
    known_pages = with_domain(urls).select("id", "domain", lit(True).alias("known"))
    totals = page_stats.join(known_pages, "id", "left").agg(
        _sum_where(isnull("known"), "n").alias("orphan"),
        _sum_where(col("known") & isnull("domain"), "n").alias("no_domain"),
        _sum_where(col("domain") == "", "n").alias("empty_domain"),
        F.sum("unset").alias("unset_time"),
        F.sum("repeats").alias("repeat"),
    )
    return totals.fillna(0).unpivot([], totals.columns, "problem", "n")


def _sum_where(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))
