"""How much a model relies on each feature, and which features drive the score of one row.

For a whole table one feature at a time is shuffled; for single rows it is set to its typical value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetchurn.functions.hashing import hash32
from fleetchurn.operators.indexing import hashed_row_index
from fleetchurn.operators.profile import unpivot_numeric
from fleetchurn.operators.quantiles import exact_quantiles


def shuffled_features(rows: DataFrame, features: list[str], key: str, seed: int = 0) -> DataFrame:
    """``rows`` once as they are (``shuffled`` null), and once per feature with its values dealt out anew.

    Rows are put in a seeded random order, and each feature moves on by a seeded
    number of places of its own; every value, null or not, ends up in one row.
    """
    ordered = hashed_row_index(rows, key, seed=seed, salt="shuffle").checkpoint()
    size = F.greatest(F.col("_group_size"), F.lit(2))
    moves = [F.lit(1) + F.pmod(hash32(seed, "shift", F.lit(name)), size - 1) for name in features]
    given = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.pmod(F.col("_idx") + move, F.col("_group_size")).alias("to"), F.col(name).cast("string").alias("value"))
            for name, move in zip(features, moves, strict=True)
        ]
    )
    # one value per feature and row
    received = (
        ordered.select(F.explode(given).alias("g"))
        .groupBy(F.col("g.to").alias("_to"))
        .agg(F.map_from_entries(F.collect_list(F.struct("g.name", "g.value"))).alias("_received"))
    )
    cases = F.array(F.lit(None).cast("string"), *[F.lit(name) for name in features])
    every = ordered.join(received, F.col("_idx") == F.col("_to")).withColumn("shuffled", F.explode(cases))
    kinds = {f.name: f.dataType for f in rows.schema}
    new = {
        name: F.when(F.col("shuffled") == F.lit(name), F.col("_received")[name].cast(kinds[name])).otherwise(F.col(name))
        for name in features
    }
    return every.withColumns(new).select(*rows.columns, "shuffled")


def typical_values(rows: DataFrame, numeric: list[str], text: list[str]) -> dict[str, float | str | None]:
    """The median of each numeric column and the most frequent value of each text column, without nulls.

    Equally frequent texts give the smallest one; a column without values gives None.
    """
    medians = exact_quantiles(unpivot_numeric(rows, numeric), [0.5])
    counts = rows.unpivot([], text, "feature", "value").dropna().groupBy("feature", "value").agg((-F.count(F.lit(1))).alias("n"))
    frequent = counts.groupBy("feature").agg(F.min(F.struct("n", "value")).alias("first"))
    modes = {r["feature"]: r["first"]["value"] for r in frequent.collect()}
    return {name: medians.get(name, [None])[0] for name in numeric} | {name: modes.get(name) for name in text}


def cases_with_typical_values(rows: DataFrame, typical: dict[str, float | str | None]) -> DataFrame:
    """``rows`` once as they are (``feature`` null), and once per feature with only that one set to its typical value.

    A feature without a typical value keeps its own.
    """
    cases = F.array(F.lit(None).cast("string"), *[F.lit(name) for name in typical])
    changed = {
        name: F.when(F.col("feature") == F.lit(name), F.lit(value)).otherwise(F.col(name))
        for name, value in typical.items()
        if value is not None
    }
    return rows.withColumn("feature", F.explode(cases)).withColumns(changed)


def ranked_drops(scored: DataFrame, key: str) -> DataFrame:
    """Each row's features by how far ``probability`` drops in their case, the largest drop first."""
    own = F.max(F.when(F.col("feature").isNull(), F.col("probability"))).over(Window.partitionBy(key))
    order = Window.partitionBy(key).orderBy(F.desc("drop"), "feature")
    return (
        scored.select(key, "feature", own.alias("own"), F.col("probability").alias("typical_probability"))
        .where(F.col("feature").isNotNull())
        .select(key, "feature", F.col("own").alias("probability"), "typical_probability")
        .withColumn("drop", F.col("probability") - F.col("typical_probability"))
        .withColumn("reason_rank", F.row_number().over(order))
    )
