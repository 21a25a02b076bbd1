"""Domain counts from a stream of ``visits`` joined to the static ``urls`` table.

As in the batch jobs, each micro-batch is pre-aggregated by page before the join. The counts are
then added to a stored table. A streaming aggregation would have to join first, exposing it to skew
from hot pages, and without a watermark it would retain state for every past hour.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.browser_time import to_browser_time, to_utc_hour
from tallymill.incremental.stored_table import StoredTable
from tallymill.operators.browsing import (
    filter_valid_time_visits,
    domain_counts,
    domain_sort_order,
    filter_visits_between,
)
from tallymill.operators.ranking import top_k
from tallymill.plans.browsing import WEEK_END, WEEK_START
from tallymill.sources.tables import DataLocation, read_table
from tallymill.streaming.run import DEFAULT_RUN, StreamRun


def stream_hourly_domain_visits(
    spark: SparkSession, data: DataLocation, *, run: StreamRun = DEFAULT_RUN
) -> DataFrame:
    """Count visits per domain and event-time hour. Late visits update hours already written."""
    run = run.opened(spark, "hourly_domain_visits")
    urls = read_table(spark, data, "urls")
    schema = "hour_start TIMESTAMP, domain STRING, n BIGINT"
    hourly_visits = StoredTable(
        spark, f"{run.store}/hourly_visits", schema, ["hour_start", "domain"]
    )

    def upsert_batch(visits: DataFrame, batch_id: int) -> None:
        batch_counts = domain_counts(
            urls,
            filter_valid_time_visits(visits),
            hour_start=to_utc_hour(col("visit_time")),
        )
        hourly_visits.upsert_sums(batch_counts, "n", batch_id)

    run.for_each_batch(run.source(spark, data, "visits"), upsert_batch)
    return hourly_visits.read()


def stream_top_domains(
    spark: SparkSession,
    data: DataLocation,
    *,
    start: date = WEEK_START,
    end: date = WEEK_END,
    top: int = 5,
    run: StreamRun = DEFAULT_RUN,
) -> DataFrame:
    """Update the most visited domains for a date range after each micro-batch."""
    period = [to_browser_time(start), to_browser_time(end)]
    run = run.opened(spark, "top_domains", period=period, top=top)
    urls = read_table(spark, data, "urls")
    totals = StoredTable(
        spark, f"{run.store}/domain_counts", "domain STRING, n BIGINT", ["domain"]
    )
    top_domains = StoredTable(
        spark,
        f"{run.store}/top_domains",
        "rank BIGINT, domain STRING, n BIGINT",
        ["rank"],
    )

    def upsert_batch(visits: DataFrame, batch_id: int) -> None:
        totals.upsert_sums(domain_counts(urls, visits), "n", batch_id)
        # Counts never decrease, so only the previous top k and this batch's domains can qualify.
        candidates = totals.changes(batch_id).unionByName(
            top_domains.read().drop("rank")
        )
        latest_counts = candidates.groupBy("domain").agg(F.max("n").alias("n"))
        top_domains.upsert(top_k(latest_counts, top, *domain_sort_order()), batch_id)

    run.for_each_batch(
        filter_visits_between(run.source(spark, data, "visits"), start, end),
        upsert_batch,
    )
    return top_domains.read().orderBy("rank")
