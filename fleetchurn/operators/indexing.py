"""Dense 0-based row numbers without a single-task window.

Rows are ordered by a seeded 32-bit hash of their key (then the key).  The
hash range is cut into equal buckets, rows are numbered within each bucket,
and a small table of per-bucket offsets - at most ``buckets`` rows per group -
is broadcast back.  Uniform hashes keep the buckets evenly sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetchurn.functions.hashing import TWO_POW_32, hash32


def hashed_row_index(
    df: DataFrame,
    key: str,
    seed: int = 0,
    salt: str = "index",
    group: str | None = None,
    buckets: int = 1024,
    index_col: str = "_idx",
) -> DataFrame:
    """Add ``index_col``: position (0-based) of each row within ``group`` by (h, key).

    Also adds ``_group_size`` (rows in the row's group).  Only the
    (group, bucket) counts reach the driver.
    """
    g = group or "_all"
    keyed = df.withColumn("_h", hash32(seed, salt, F.col(key)))
    if group is None:
        keyed = keyed.withColumn("_all", F.lit(0))
    keyed = keyed.withColumn("_b", F.floor(F.col("_h") * F.lit(buckets) / F.lit(TWO_POW_32)).cast("int"))
    sizes = keyed.groupBy(g, "_b").agg(F.count(F.lit(1)).alias("_n")).collect()
    per_group: dict = {}
    for r in sizes:
        per_group.setdefault(r[g], []).append((r["_b"], r["_n"]))
    offsets = []
    for grp, rows in per_group.items():
        total = sum(n for _, n in rows)
        running = 0
        for b, n in sorted(rows):
            offsets.append((grp, b, running, total))
            running += n
    gtype = keyed.schema[g].dataType.simpleString()
    offset_df = df.sparkSession.createDataFrame(offsets, f"`{g}` {gtype}, _b int, _off bigint, _group_size bigint")
    w = Window.partitionBy(g, "_b").orderBy("_h", key)
    ranked = keyed.withColumn("_r", F.row_number().over(w))
    # groups x buckets rows: a bounded broadcast
    joined = ranked.join(
        F.broadcast(offset_df.withColumnRenamed(g, "_g")),
        [ranked[g].eqNullSafe(F.col("_g")), ranked["_b"] == offset_df["_b"]],
    )
    return joined.select(
        *[ranked[c] for c in df.columns],
        (F.col("_off") + F.col("_r") - 1).alias(index_col),
        F.col("_group_size"),
    )
