"""Joins that stay balanced when one key holds a large share of the rows.

A purchase table may have a single card carrying a tenth (or a third) of all
rows, and one fleet customer may own a large share of the cards.  A plain
shuffle join sends every row of such a key to one task.  Here the hot keys
are found from a seeded sample of the large side: a key whose sampled share
exceeds ``1 / max_hot_keys`` is hot, so there are at most ``max_hot_keys`` of
them - a proven bound.  The join is then salted: rows of a hot key get one of
``salts`` salt values from a hash of a spreading column (the purchase id),
and the lookup row of each hot key is repeated once per salt, so a hot key's
rows spread over ``salts`` tasks while every other key keeps salt 0.  The
lookup side grows by at most ``max_hot_keys * (salts - 1)`` rows, and the
result is exactly the plain join whichever keys the sample picks; the sample
only decides how the work is spread.  It is one join over one copy of the
input, so nothing upstream is computed twice.

Adaptive execution's skew-join splitting (switched on by the jobs) covers the
same case at run time; salting also holds when a hot key's rows are too many
for the split partitions of a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
SALTS = 64


def sampled_hot_keys(sample: DataFrame, key: str, max_hot_keys: int = MAX_HOT_KEYS) -> list:
    """Keys whose share of ``sample`` exceeds ``1 / max_hot_keys`` (and that appear often enough to matter)."""
    return sampled_hot_keys_by_column(sample, [key], max_hot_keys)[key]


def sampled_hot_keys_by_column(sample: DataFrame, keys: list[str], max_hot_keys: int = MAX_HOT_KEYS) -> dict[str, list]:
    """For each column of ``keys``, its values whose share of ``sample`` exceeds ``1 / max_hot_keys``.

    One count and one ``cube`` aggregate over the sample; at most
    ``max_hot_keys`` values per column can pass, so what is collected is bounded.
    """
    total = sample.count()
    found: dict[str, list] = {k: [] for k in keys}
    if total == 0:
        return found
    limit = max(total / float(max_hot_keys), float(MIN_SAMPLED_ROWS))
    grouped = sample.cube(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.grouping(k).alias(f"_g_{k}") for k in keys])
    rows = grouped.filter(F.col("_n") > F.lit(limit)).collect()
    for r in rows:
        for k in keys:
            alone = r[f"_g_{k}"] == 0 and all(r[f"_g_{o}"] == 1 for o in keys if o != k)
            if alone and r[k] is not None:
                found[k].append(r[k])
    return found


def salted_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: list,
    spread: str,
    how: str = "left",
    salts: int = SALTS,
) -> DataFrame:
    """``big.join(lookup, key, how)`` with the ``hot`` keys' rows spread over ``salts`` tasks.

    ``lookup`` holds at most one row per key; ``spread`` is a column of ``big``
    whose hash spreads a hot key's rows (a unique id).  ``how`` is an inner,
    left, left-semi or left-anti join.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if not hot:
        return big.join(lookup, key, how)
    is_hot = F.col(key).isin(hot)
    big_salted = big.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(spread)), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    )
    salt_values = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    lookup_salted = lookup.withColumn("_salt", F.explode(salt_values))
    return big_salted.join(lookup_salted, [key, "_salt"], how).drop("_salt")


def skew_safe_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    spread: str,
    how: str = "left",
    sample_source: DataFrame | None = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 17,
) -> DataFrame:
    """``big.join(lookup, key, how)`` with hot keys found by sampling and salted.

    ``sample_source`` (default ``big``) is where the key shares are sampled;
    passing the raw scan behind ``big`` keeps the sample from recomputing
    ``big``'s own shuffles.
    """
    source = big if sample_source is None else sample_source
    hot = sampled_hot_keys(source.select(key).sample(fraction=fraction, seed=seed), key)
    return salted_join(big, lookup, key, hot, spread, how)
