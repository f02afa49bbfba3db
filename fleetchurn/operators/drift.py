"""How far the features' distributions have moved between two feature tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetchurn.operators.profile import unpivot_numeric
from fleetchurn.operators.quantiles import exact_quantiles

#: A group's share of the rows counts as no less than this, so that an empty group has a finite weight.
LEAST_SHARE = 0.0001


def population_stability(old: DataFrame, new: DataFrame, numeric: list[str], text: list[str], groups: int = 10) -> DataFrame:
    """``feature, psi``: the population stability index of each column between two versions of a table.

    Numeric values are grouped by the old version's quantiles, text by its values;
    missing values are a group of their own.  The index is 0 for equal versions and
    grows with every group's gain or loss.  It is null if a version has no rows.
    """
    cuts = exact_quantiles(unpivot_numeric(old, numeric), [k / groups for k in range(1, groups)], interpolate=False)

    def group(name: str) -> Column:
        if name in text:
            return F.concat(F.lit("="), F.col(name))
        below = [(F.col(name).cast("double") > F.lit(cut)).cast("int") for cut in cuts.get(name, [])]
        return F.when(F.col(name).isNotNull(), sum(below, F.lit(0)).cast("string"))

    def counted(version: DataFrame, count: str) -> DataFrame:
        long = version.select(*[group(c).alias(c) for c in [*numeric, *text]]).unpivot([], [*numeric, *text], "feature", "part")
        return long.groupBy("feature", "part").agg(F.count(F.lit(1)).alias(count))

    before, after = counted(old, "old_rows"), counted(new, "new_rows").withColumnsRenamed({"feature": "_feature", "part": "_part"})
    same = (F.col("feature") == F.col("_feature")) & F.col("part").eqNullSafe(F.col("_part"))
    old_total, new_total = old.count(), new.count()

    def share(rows: str, total: int) -> Column:
        return F.greatest(F.coalesce(rows, F.lit(0)) / F.lit(float(total or 1)), F.lit(LEAST_SHARE))

    p, q = share("old_rows", old_total), share("new_rows", new_total)
    index = F.sum((q - p) * F.log(q / p)) if old_total and new_total else F.max(F.lit(None).cast("double"))
    found = before.join(after, same, "full").groupBy(F.coalesce("feature", "_feature").alias("feature")).agg(index.alias("psi"))
    names = old.sparkSession.createDataFrame([(c,) for c in [*numeric, *text]], "feature string")
    return names.join(found, "feature", "left")
