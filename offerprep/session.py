"""Spark session configuration. These settings affect performance only, not results."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

_NEW_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The market streams keep state for every listing, so use RocksDB to store it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A report generates more classes than the default cache holds, so streams would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a call site for every expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName("offerprep")
        .setAll({**_NEW_SESSION_SETTINGS, **(settings or {})}.items())
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def apply_default_settings(spark: SparkSession) -> None:
    """Apply the two settings that jobs rely on, unless the session already sets them."""
    defaults = {
        # Optimize skewed joins even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # By default, listing a batch of small workbooks launches one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            32, spark.sparkContext.defaultParallelism
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
