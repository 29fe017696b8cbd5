"""SparkSession creation and default configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Options that can only be set when the session starts.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up this run's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration or ``spark-submit`` can override.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Splitting skewed join partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state tracks every message seen, so it must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A release has about 200,000 rows per megabyte, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
}


def get_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to spark-submit."""
    builder_options = {**STARTUP_OPTIONS, **(options or {})}
    spark = (
        SparkSession.builder.appName("waitscope")
        .config(map=builder_options)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in builder_options and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def using_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the original values on exit."""
    original_options = {key: spark.conf.get(key) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_options.items():
            spark.conf.set(key, value)
