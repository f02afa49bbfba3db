"""Session settings the library relies on.

The library never creates its own SparkSession; callers pass one in.  These
helpers read (and, only where unset, fill in) the settings the jobs need.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

STORE_CONF = "spark.fleetchurn.store.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    Jobs cut long lineages by writing there, so on a cluster it must be a
    shared file system (HDFS, object store), never a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///tmp/checkpoints) before running the jobs"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write into the configured shared folder."""
    folder = checkpoint_dir(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
    except Exception:
        pass
    return folder


def store_root(spark: SparkSession) -> str:
    """Root folder of the stored tables.

    ``spark.fleetchurn.store.dir`` wins when set; otherwise the tables live in a
    ``fleetchurn`` folder inside the session's checkpoint folder.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark) + "/fleetchurn"


def tuned_session(spark: SparkSession) -> None:
    """Turn on adaptive execution with skew-join splitting and partition coalescing, and compiled steps.

    These are stock Spark settings; jobs call this so a hot card or customer
    (one card carries a tenth of all purchases) is split across tasks at run
    time instead of stalling one task.

    Generated methods are kept below 8,000 bytes of bytecode, the most that the
    JVM compiles.  Steps with dozens of columns or sums exceed it, and would be
    interpreted for every row.
    """
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
        ("spark.sql.codegen.hugeMethodLimit", "8000"),
    ):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
