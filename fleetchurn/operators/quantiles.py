"""Exact interpolated quantiles without holding a whole column in one task.

Spark's ``percentile`` aggregate keeps a map of every distinct value of a
group and merges it in one task, which does not hold for large columns.  Here
values are first reduced to (column, value, count) rows, range-partitioned by
(column, value) and checkpointed, so partition ``i`` holds smaller values than
partition ``i + 1``.  Per-partition totals - a table of at most
partitions x columns rows - locate the partition and local rank of each
wanted order statistic, and a window runs only inside the few partitions that
hold one.  Positions follow the usual linear interpolation: the p-quantile of
sorted ``x_0 .. x_{n-1}`` lies at position ``p (n - 1)``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    long: DataFrame, probs: list[float], partitions: int = 64, interpolate: bool = True
) -> dict[str, list[float | None]]:
    """``{column_name: [q(p) for p in probs]}`` over the non-NULL ``value`` of each column.

    ``long`` has columns ``column_name`` and ``value`` (double).  Without
    ``interpolate``, q(p) is the smallest value with at least the share p of the
    column at or below it.  Only per-partition counts and the picked values reach the driver.
    """
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    ranged = (
        counts.repartitionByRange(partitions, "column_name", "value")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_pid", "column_name").agg(F.sum("c").alias("n")).collect()
    per_column: dict[str, list[tuple[int, int]]] = {}
    for r in sizes:
        per_column.setdefault(r["column_name"], []).append((r["_pid"], r["n"]))

    targets = []  # (column, pid, local rank, global rank)
    positions: dict[str, list[tuple[float, int, int]]] = {}
    for column, parts in per_column.items():
        parts.sort()
        total = sum(n for _, n in parts)
        wanted = []
        for p in probs:
            pos = p * (total - 1) if interpolate else max(math.ceil(Fraction(str(p)) * total) - 1, 0)
            wanted.append((pos, math.floor(pos), math.ceil(pos)))
        positions[column] = wanted
        ranks = sorted({k for _, lo, hi in wanted for k in (lo, hi)})
        offset = 0
        for pid, n in parts:
            for k in ranks:
                if offset <= k < offset + n:
                    targets.append((column, pid, k - offset, k))
            offset += n

    picked: dict[tuple[str, int], float] = {}
    if targets:
        spark = long.sparkSession
        target_df = spark.createDataFrame(targets, "column_name string, _pid int, local bigint, k bigint")
        w = Window.partitionBy("_pid", "column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        needed = ranged.join(F.broadcast(target_df.select("column_name", "_pid").distinct()), ["column_name", "_pid"], "left_semi")
        cumulative = needed.withColumn("_cum", F.sum("c").over(w))
        # targets: at most columns x probabilities x 2 rows, a bounded broadcast
        hits = cumulative.join(F.broadcast(target_df), ["column_name", "_pid"]).filter(
            (F.col("_cum") - F.col("c") <= F.col("local")) & (F.col("local") < F.col("_cum"))
        )
        for r in hits.select("column_name", "k", "value").collect():
            picked[(r["column_name"], r["k"])] = r["value"]

    out: dict[str, list[float | None]] = {}
    for column, wanted in positions.items():
        values = []
        for pos, lo, hi in wanted:
            a, b = picked[(column, lo)], picked[(column, hi)]
            values.append(a + (pos - lo) * (b - a))
        out[column] = values
    return out
