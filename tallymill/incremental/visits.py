"""Visit counts per day and domain, updated incrementally from overlapping history exports.

A ledger records every counted visit for deduplication. A merge first appends the export's new
visits to the ledger, then updates the counts to the ledger's version. If it fails between the two
steps, the next merge finds those visits in the ledger and completes the update.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.browser_time import to_utc_date
from tallymill.incremental.stored_table import StoredTable
from tallymill.operators.browsing import filter_valid_time_visits, with_domain
from tallymill.operators.joins import lookup_join
from tallymill.scratch import scratch_scope
from tallymill.sources.tables import DataLocation, read_table, require_stable_ids


def merge_history_export(
    spark: SparkSession, data: DataLocation, *, store: str
) -> DataFrame:
    """Merge one export of ``urls`` and ``visits`` into the daily counts under ``store``."""
    require_stable_ids(spark, data, "visits")
    daily_counts = DailyDomainCounts(spark, store)
    daily_counts.merge(
        read_table(spark, data, "urls"), read_table(spark, data, "visits")
    )
    return daily_counts.counts.read()


class DailyDomainCounts:
    """Maintains the visit ``ledger`` and daily ``counts`` tables under one directory."""

    def __init__(self, spark: SparkSession, store: str):
        key_schema = "visit_date DATE, domain STRING"
        # Ids increase in arrival order, so an export touches only a few id ranges.
        self.ledger = StoredTable(
            spark,
            f"{store}/ledger",
            f"id BIGINT, {key_schema}",
            bucket_by="id div 1000000",
        )
        self.counts = StoredTable(
            spark,
            f"{store}/counts",
            f"{key_schema}, n BIGINT",
            ["visit_date", "domain"],
        )

    def merge(self, urls: DataFrame, visits: DataFrame) -> None:
        """Add previously unseen visits to the counts. Ids must be unique within the export."""
        with scratch_scope(visits.sparkSession):
            self.record(urls, visits)
            self.catch_up()

    def record(self, urls: DataFrame, visits: DataFrame) -> None:
        """Append new visits to the ledger. Unmatched URLs are skipped; a later export may add them."""
        version = self.ledger.next_version()
        new_visits_df = filter_valid_time_visits(visits)
        if version > 0:
            min_id, max_id = new_visits_df.agg(F.min("id"), F.max("id")).first()
            existing_df = self.ledger.read(near=new_visits_df).filter(
                col("id").between(min_id, max_id)
            )
            new_visits_df = new_visits_df.join(existing_df, "id", "anti")
        domains_df = with_domain(urls).select(col("id").alias("url"), "domain")
        entries_df = lookup_join(new_visits_df, domains_df, "url").select(
            "id", to_utc_date(col("visit_time")).alias("visit_date"), "domain"
        )
        self.ledger.upsert(entries_df, version)

    def catch_up(self) -> None:
        """Apply all pending ledger versions to the counts, updating days already written."""
        for version in range(self.counts.next_version(), self.ledger.next_version()):
            increments_df = (
                self.ledger.changes(version).groupBy(*self.counts.keys).count()
            )
            self.counts.upsert_sums(
                increments_df.withColumnRenamed("count", "n"), "n", version
            )
