"""Column profiles of a table, returned as long tables (one row per column).

Per-column statistics unpivot the columns into (column_name, value) rows and
aggregate by column name: the partial aggregate runs map-side, so each task
sends at most one partial row per column through the shuffle.  Exact
quantiles come from ``fleetchurn.operators.quantiles`` (range-partitioned
value counts, no single-task merge); ``percentile_approx`` serves the
approximate variant.  Per-column bounds that a second
pass needs are a one-row-per-column table, broadcast explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetchurn.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def categorical_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not is_numeric(f.dataType)]


def unpivot_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form (column_name, value) with every value as a double; NULLs dropped."""
    return (
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        .unpivot([], columns, "column_name", "value")
        .filter(F.col("value").isNotNull())
    )


# ---------------------------------------------------------------- overview
def column_info(df: DataFrame) -> DataFrame:
    """Position, Spark type name, non-NULL count and role of every column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f.name) for f in fields])
    long = counts.unpivot([], [f.name for f in fields], "column_name", "non_null")
    meta = df.sparkSession.createDataFrame(
        [
            (i + 1, f.name, f.dataType.simpleString(), "numeric" if is_numeric(f.dataType) else "categorical")
            for i, f in enumerate(fields)
        ],
        "position int, column_name string, data_type string, role string",
    )
    return F.broadcast(meta).join(long, "column_name").select(
        "position", "column_name", "data_type", F.col("non_null").cast("bigint"), "role"
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Distinct non-NULL values of every column, compared exactly.

    Numbers are compared by value (as doubles, so -0.0 equals 0.0) and other
    types by their text.  The distinct step is a partial aggregate, so
    low-cardinality columns collapse before the shuffle.
    """
    fields = df.schema.fields
    nums = [f.name for f in fields if is_numeric(f.dataType)]
    texts = [f.name for f in fields if not is_numeric(f.dataType)]
    parts = []
    if nums:
        parts.append(
            unpivot_numeric(df, nums).select("column_name", F.col("value").cast("string").alias("v"), F.lit(0).alias("k"))
        )
    if texts:
        parts.append(
            df.select(*[F.col(c).cast("string").alias(c) for c in texts])
            .unpivot([], texts, "column_name", "v")
            .filter(F.col("v").isNotNull())
            .select("column_name", "v", F.lit(1).alias("k"))
        )
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    counted = long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    return (
        names.join(counted, "column_name", "left")
        .select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN in floating columns."""
    exprs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(F.col(f.name))
        exprs.append(F.count_if(missing).cast("bigint").alias(f.name))
    return df.agg(*exprs).unpivot([], [f.name for f in df.schema.fields], "column_name", "missing")


# ---------------------------------------------------------------- numeric
def quartile_table(df: DataFrame, long: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, q1, q2, q3) with exact interpolated quartiles; NULL for all-NULL columns."""
    q = exact_quantiles(long, [0.25, 0.5, 0.75])
    rows = [(c, *(q.get(c) or [None, None, None])) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, q1 double, q2 double, q3 double")


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    long = unpivot_numeric(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    # one row per profiled column: a bounded broadcast
    quartiles = F.broadcast(quartile_table(df, long, columns))
    return _all_columns(df, columns, stats).join(quartiles, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q1").alias("q25"),
        F.col("q2").alias("q50"),
        F.col("q3").alias("q75"),
        "max",
    )


def approx_describe_numeric(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count, min and max with approximate quartiles (``percentile_approx``).

    With the default accuracy the rank error is at most n / 10 000.
    """
    long = unpivot_numeric(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max"),
    )
    return _all_columns(df, columns, stats).select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def _all_columns(df: DataFrame, columns: list[str], stats: DataFrame) -> DataFrame:
    """Left-join per-column stats to the full column list, so all-NULL columns keep a row."""
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left")


def corrected_skew(n: Column, g1: Column, m2: Column) -> Column:
    """Bias-corrected sample skewness from the population value ``g1``."""
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(m2 == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def corrected_kurtosis(n: Column, g2: Column, m2: Column) -> Column:
    """Bias-corrected sample excess kurtosis from the population value ``g2``."""
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(m2 == 0, F.lit(0.0))
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )


def skew_kurtosis(df: DataFrame, columns: list[str], digits: int | None = 2) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis per column (pandas' definitions)."""
    long = unpivot_numeric(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("value").cast("double").alias("n"),
        F.var_pop("value").alias("m2"),
        F.skewness("value").alias("g1"),
        F.kurtosis("value").alias("g2"),
    )
    skew = corrected_skew(F.col("n"), F.col("g1"), F.col("m2"))
    kurt = corrected_kurtosis(F.col("n"), F.col("g2"), F.col("m2"))
    if digits is not None:
        skew, kurt = F.round(skew, digits), F.round(kurt, digits)
    return _all_columns(df, columns, moments).select(
        "column_name", skew.alias("skew"), kurt.alias("kurtosis")
    )


def _bounds(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.min("value").alias("lo_raw"), F.max("value").alias("hi_raw")
    )


def histogram(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts from min to max (last bin closed), all bins listed.

    A constant column is widened by 0.5 on each side.
    """
    long = unpivot_numeric(df, columns)
    bounds = (
        _bounds(long)
        .withColumn("lo", F.when(F.col("lo_raw") == F.col("hi_raw"), F.col("lo_raw") - 0.5).otherwise(F.col("lo_raw")))
        .withColumn("hi", F.when(F.col("lo_raw") == F.col("hi_raw"), F.col("hi_raw") + 0.5).otherwise(F.col("hi_raw")))
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
        .select("column_name", "lo", "hi", "w")
    )
    near = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1, F.lit(bins))
    # the division may round over a bound; the bounds as printed decide
    exact = (
        F.when(F.col("value") < F.col("lo") + (F.col("near") - 1) * F.col("w"), F.col("near") - 1)
        .when((F.col("value") >= F.col("lo") + F.col("near") * F.col("w")) & (F.col("near") < bins), F.col("near") + 1)
        .otherwise(F.col("near"))
    )
    # one row per profiled column: a bounded broadcast
    binned = (
        long.join(F.broadcast(bounds), "column_name")
        .withColumn("near", near)
        .select("column_name", exact.cast("int").alias("bin"))
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    grid = bounds.select(
        "column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def box_stats(df: DataFrame, columns: list[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within the fences) and outlier count."""
    long = unpivot_numeric(df, columns)
    quart = quartile_table(df, long, columns).select(
        "column_name", F.col("q1"), F.col("q2").alias("median"), F.col("q3")
    )
    fences = quart.select(
        "*",
        (F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).alias("_lf"),
        (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("_uf"),
    )
    # one row per profiled column: a bounded broadcast
    tails = (
        long.join(F.broadcast(fences.select("column_name", "_lf", "_uf")), "column_name")
        .groupBy("column_name")
        .agg(
            F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("lower_whisker"),
            F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("upper_whisker"),
            F.count_if((F.col("value") < F.col("_lf")) | (F.col("value") > F.col("_uf"))).cast("bigint").alias("outliers"),
        )
    )
    return quart.join(tails, "column_name", "left").select(
        "column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
    )


# The standard normal density underflows to exactly 0.0 in double precision
# beyond 39 standard deviations, so contributions further away are skipped
# without changing any result.
KERNEL_REACH = 39.0


def density_curve(df: DataFrame, columns: list[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, Scott's bandwidth.

    Values are first collapsed to (column, value, multiplicity); each distinct
    value then contributes to the grid points within its kernel's reach, which
    is a bounded ``explode`` per value rather than a cross product of values and
    grid points.  Columns with fewer than 2 values or zero deviation have no rows.
    """
    long = unpivot_numeric(df, columns)
    stats = (
        long.groupBy("column_name")
        .agg(
            F.count("value").alias("n"),
            F.stddev_samp("value").alias("s"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("g0", F.col("lo") - 3 * F.col("h"))
        .withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(float(points - 1)))
    )
    distinct_values = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("mult"))
    last = points - 1
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first_idx = F.greatest(F.lit(0), F.ceil((F.col("value") - reach - F.col("g0")) / F.col("step")).cast("int"))
    last_idx = F.least(F.lit(last), F.floor((F.col("value") + reach - F.col("g0")) / F.col("step")).cast("int"))
    # one row per profiled column: a bounded broadcast
    touched = (
        distinct_values.join(F.broadcast(stats), "column_name")
        .filter(first_idx <= last_idx)
        .select("column_name", "value", "mult", "g0", "step", "h", "n",
                F.explode(F.sequence(first_idx, last_idx)).alias("idx"))
    )
    x = F.col("g0") + F.col("idx") * F.col("step")
    z = (x - F.col("value")) / F.col("h")
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    sums = touched.groupBy("column_name", "idx").agg(F.sum(F.col("mult") * phi).alias("_k"))
    grid = stats.select("column_name", "g0", "step", "h", "n", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("idx"))
    return grid.join(sums, ["column_name", "idx"], "left").select(
        "column_name",
        (F.col("idx") + 1).cast("int").alias("point"),
        (F.col("g0") + F.col("idx") * F.col("step")).alias("x"),
        (F.coalesce(F.col("_k"), F.lit(0.0)) / (F.col("n") * F.col("h"))).alias("density"),
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Each task adds up products of columns, a matrix at a time, and sends one row
    per pair; no input row is multiplied.  Values are taken relative to their
    column's minimum, which keeps the sums precise.  Every unordered pair is
    computed once and mirrored, so the matrix is exactly symmetric.  NULL when
    fewer than 2 rows or either column is constant over them; the diagonal is 1
    otherwise.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    lowest = np.array([0.0 if v is None else v for v in values.agg(*[F.min(c) for c in columns]).first()])
    i, j = (side.astype(np.int32) for side in np.triu_indices(len(columns)))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, square, product = np.zeros((4, len(columns), len(columns)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - lowest
            here = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x)
            count += here.T @ here
            total += x.T @ here
            square += (x * x).T @ here
            product += x.T @ x
        sums = [count[i, j], total[i, j], total[j, i], square[i, j], square[j, i], product[i, j]]
        names = ["i", "j", "n", "x", "y", "xx", "yy", "xy"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (i, j, *sums)], names=names)

    sums = values.mapInArrow(products, "i int, j int, n double, x double, y double, xx double, yy double, xy double")
    stats = sums.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")])

    def deviation(squares: str, total: str) -> Column:
        left = F.col(squares) - F.col(total) * F.col(total) / F.col("n")
        # what rounding leaves of a constant column counts as none
        return F.when(left > F.col(squares) * 1e-12, left)

    spread = F.sqrt(deviation("xx", "x") * deviation("yy", "y"))
    ratio = (F.col("xy") - F.col("x") * F.col("y") / F.col("n")) / spread
    r = F.when(
        (F.col("n") >= 2) & spread.isNotNull(),
        F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), ratio))),
    )
    names = F.array(*[F.lit(c) for c in columns])
    a, b = names[F.col("i")], names[F.col("j")]

    def entry(first: Column, second: Column) -> Column:
        return F.struct(first.alias("column_a"), second.alias("column_b"), F.col("r").alias("correlation"))

    both = F.when(F.col("i") == F.col("j"), F.array(entry(a, b))).otherwise(F.array(entry(a, b), entry(b, a)))
    return stats.withColumn("r", r).select(F.explode(both).alias("e")).select("e.*")


def describe_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, distinct count, most frequent value (ties: smallest) and its frequency.

    Values are compared as text; dates as ISO ``yyyy-mm-dd``.
    """
    long = (
        df.select(*[F.col(c).cast("string").alias(c) for c in columns])
        .unpivot([], columns, "column_name", "value")
        .filter(F.col("value").isNotNull())
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("a"), F.col("value").alias("b"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    )
    return _all_columns(df, columns, stats).select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        "top",
        "freq",
    )
