"""State location, trigger configuration and execution for streaming jobs."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tallymill.incremental.stored_table import StoredTable
from tallymill.scratch import scratch_path, scratch_scope
from tallymill.sources.tables import DataLocation, read_stream


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    ``store`` is a per-job directory on shared storage for its tables and checkpoint. Rerunning
    with the same directory resumes the job; if unset, the job starts fresh in a scratch directory.
    ``interval`` sets a processing-time trigger, such as ``"1 minute"``, that runs until stopped.
    If unset, the job processes the available files, ``files_per_batch`` at a time, and returns.
    """

    store: str | None = None
    files_per_batch: int = 1_000
    interval: str | None = None

    def opened(
        self, spark: SparkSession, job_name: str, **options: object
    ) -> "StreamRun":
        """Return a run with ``store`` set, validating that it holds no other job's state.

        ``options`` must match too: resuming with a different period, for example, would mix results.
        """
        if self.store is None:
            return replace(self, store=scratch_path(spark, job_name))
        job_signature = f"{job_name} {json.dumps(options, sort_keys=True)}"
        owner_table = StoredTable(spark, f"{self.store}/owner", "job STRING")
        owner_table.upsert(
            spark.range(1).select(lit(job_signature).alias("job")), version=0
        )
        if (stored_signature := owner_table.read().first().job) != job_signature:
            raise ValueError(
                f"{self.store} holds the state of {stored_signature}, not of {job_signature}"
            )
        return self

    def source(
        self, spark: SparkSession, data: DataLocation, table_name: str
    ) -> DataFrame:
        """Read an input table as a stream."""
        return read_stream(spark, data, table_name, self.files_per_batch)

    def execute(self, writer: DataStreamWriter) -> None:
        """Start a query from this run's checkpoint and block until it terminates."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{self.store}/checkpoint"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` on each micro-batch, then delete that batch's scratch tables.

        The callback should use the batch ID as its table version. A batch replayed after a crash
        has the same ID, which makes the write idempotent.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        self.execute(
            stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
        )

    def mirror(
        self, aggregate: DataFrame, table_name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregation into a stored table and return the table's contents."""
        schema = aggregate.schema.toNullable().toDDL()
        table = StoredTable(
            aggregate.sparkSession, f"{self.store}/{table_name}", schema, keys
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < table.next_version():
                # The batch is already committed, but must be evaluated to advance the state store.
                batch_df.write.format("noop").mode("append").save()
            table.upsert(batch_df, batch_id)

        self.for_each_batch(aggregate, upsert_batch)
        return table.read()


DEFAULT_RUN = StreamRun()
