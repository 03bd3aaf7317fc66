"""Session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for these jobs: ANSI arithmetic (no silent overflow),
# adaptive execution with skew splitting and partition coalescing, a fixed
# session time zone, and co-partitioned joins that reuse an existing
# (zone, year) partitioning instead of shuffling again.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "gridmarket", memory: str = "12g") -> SparkSession:
    """A local session with the recommended settings and the web UI off.

    In local mode the one JVM runs every task, so its heap (``memory``) is
    shared by all cores; Spark's 1 GiB default leaves sorts that spill too
    little room. The heap size applies only when this call starts the JVM.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
