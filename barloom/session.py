"""SparkSession configuration and concurrent execution of independent actions."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance; results do not depend on them.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, tables are small and directory listing is cheap.
LOCAL_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Spark sizes partitions by compressed bytes, but sorting a daily series needs far more memory.
SORT_TASK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
}

# Per session: the number of active contexts and the config keys to unset when the last one exits.
_SORT_CONF_STATE: dict[SparkSession, tuple[int, list[str]]] = {}
_LOCK = threading.Lock()


def build_session(
    local_cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the ``spark-submit`` master, or locally with ``local_cores`` threads."""
    builder = SparkSession.builder.appName("barloom").config(map=SPARK_CONF)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=LOCAL_SPARK_CONF)
        )
    return builder.config(map=dict(extra_conf or {})).getOrCreate()


@contextmanager
def sorting_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink partitions to sort in memory, without overriding explicit settings."""
    with _LOCK:
        ref_count, added_keys = _SORT_CONF_STATE.get(spark, (0, []))
        unset_keys = [
            key for key in SORT_TASK_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, SORT_TASK_CONF[key])
        _SORT_CONF_STATE[spark] = ref_count + 1, added_keys + unset_keys
    try:
        yield
    finally:
        with _LOCK:
            ref_count, added_keys = _SORT_CONF_STATE.pop(spark)
            if ref_count > 1:
                _SORT_CONF_STATE[spark] = ref_count - 1, added_keys
            else:
                for key in added_keys:
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
