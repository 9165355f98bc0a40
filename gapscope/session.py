"""Spark session settings the engine is tuned for.

On a cluster, pass :data:`CLUSTER_SETTINGS` (or equivalents) when the session is
built; :func:`local_session` is for laptops, tests and timing runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for the plans this engine produces.
CLUSTER_SETTINGS = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones,
    # and switch to broadcast joins once a side turns out to be small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (record ids seen, current licences) can grow large.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Keep timestamps and day boundaries in UTC.
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, app: str = "gapscope", **conf: str) -> SparkSession:
    """A local session with small shuffle widths and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**CLUSTER_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
