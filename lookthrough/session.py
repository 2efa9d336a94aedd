"""SparkSession setup and the default configuration the jobs are tuned for."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative jobs rerun the same plan, so cache the generated code to compile it only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-step metrics arrive as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "1000000",
    # Streaming state is never evicted, so use RocksDB to keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# In local mode tasks are small and cheap to launch, and Spark's default sizes leave cores idle.
LOCAL_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def build_session(
    name: str = "lookthrough",
    master: str | None = None,
    hive_support: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session. A cluster's own defaults give its sizes and ``spark.checkpoint.dir``."""
    builder = SparkSession.builder.appName(name).config(map=SPARK_CONFIG)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SPARK_CONFIG if is_local(master) else {}
        )
    if hive_support:
        builder = builder.enableHiveSupport()
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def command_session(
    given: SparkSession | None,
    name: str = "lookthrough",
    master: str | None = None,
    hive_support: bool = False,
    log_level: str = "WARN",
) -> Iterator[SparkSession]:
    """Yield the ``given`` or active session unchanged, or create one and stop it on exit."""
    if existing_session := given or SparkSession.getActiveSession():
        yield existing_session
        return
    with build_session(name, master, hive_support) as spark:
        spark.sparkContext.setLogLevel(log_level)
        yield spark


def is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")
