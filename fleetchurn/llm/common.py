"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetchurn.session import ensure_checkpoint_dir


def kept(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and continue from the files.

    Cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def row_keyed(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a key that no two rows share, however alike, and the key's name.

    The key of a row is the same each time the result is read.  A table read
    from Parquet has it already: the file and the row's place in it.  Any other
    is written to the checkpoint folder with its rows numbered.
    """
    name = free_name(df, "row_key")
    plan = df._jdf.queryExecution().analyzed()
    if plan.getClass().getSimpleName() == "LogicalRelation" and plan.toString().strip().endswith("parquet"):
        at = df.metadataColumn("_metadata")
        return df.withColumn(name, F.concat_ws("-", F.hex(F.xxhash64(at["file_path"])), at["row_index"])), name
    return kept(df.withColumn(name, F.monotonically_increasing_id().cast("string"))), name


def numbered(
    df: DataFrame, groups: list[str], order: list[str], into: str = "place", ties: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``into``: each row's position, from 0 and without gaps, within its group.

    Rows are ordered by ``order`` (nulls last).  The table is range-partitioned by
    group and order, so a group of any size spreads over many tasks; each
    partition numbers its own rows and only the counts per partition and group
    are summed up.  Groups may be null.  ``order`` should end in a unique column
    for the numbers to be the same on every run.  ``ties`` order rows that are equal
    in it; they may be long texts, as they play no part in the partitioning.
    """
    key = [F.col(c).asc_nulls_last() for c in [*groups, *order]]
    placed = kept(
        df.repartitionByRange(*key)
        .sortWithinPartitions(*key, *ties)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id())
    )
    counts = placed.groupBy("_part", *groups).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # at most one row per partition and one more per group
    starts = counts.select(
        F.col("_part").alias("_p"),
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return placed.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(into))
