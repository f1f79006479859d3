"""Session settings the jobs rely on, and where jobs keep their own files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Set the runtime options every job assumes: UTC times, adaptive execution
    with skew-join splitting, and the RocksDB state store that the stateful
    streaming processors need."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    # Only a progress metric needs the count of stored rows, for which each write would first look its key up.
    conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package's code reach Python workers, which run the pandas and
    stateful-processor functions: functions and classes of the package are
    serialized by value with the task, so workers need no installed copy."""
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if package.__name__ not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(package)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, checkpoint streams or store labelled outputs put
    their files under it, because every executor can reach it."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/sluice/{label}-{uuid.uuid4().hex[:12]}"


#: Rows that one task should sort at most, which takes a few hundred MB.
TASK_ROWS = 1_000_000


def tasks_for(rows: int) -> int:
    """How many tasks ``rows`` need, so that none gets much over ``TASK_ROWS``."""
    return -(-rows // TASK_ROWS)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
