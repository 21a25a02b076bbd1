"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Loops generate the same code on every iteration; these two settings let Spark compile it once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs about ten JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(job_name: str) -> SparkSession:
    """Return the active session or create one. ``spark-submit`` sets the master and resources."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(f"tallymill {job_name}").config(
        map=SESSION_SETTINGS
    )
    spark = builder.getOrCreate()
    # Prefer RocksDB: word count and degree state can outgrow the default on-heap state store.
    if not spark.sparkContext.getConf().contains(_STATE_STORE):
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    return spark
