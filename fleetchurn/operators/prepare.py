"""Preparing the feature table for churn models.

Fitted state (trimming cuts, log flags, vocabularies, scaling statistics) is
learned with one small aggregate each and kept as plain values in a
``Preparation``.  The same values render as Spark SQL expressions, used both
to build the training table and as a ``SQLTransformer`` stage saved inside the
model, so training and scoring apply identical preparation and nothing is
refitted at scoring.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from decimal import Decimal

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetchurn.operators.indexing import hashed_row_index
from fleetchurn.operators.quantiles import exact_quantiles
from fleetchurn.sources.schemas import LOGGED_FEATURES, ONE_HOT_VALUES, PLAIN_PREDICTORS

MONTHLY_AVERAGES = ["avg_mnthly_txn_value", "avg_mnthly_txn_count"]


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    return f"CAST({float(value)!r} AS DOUBLE)"


# ---------------------------------------------------------------- trimming
def quantile_cuts(df: DataFrame, columns: list[str], q: float) -> dict[str, float | None]:
    """The interpolated ``q``-quantile of each column's non-NULL values."""
    long = (
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        .unpivot([], columns, "column_name", "value")
    )
    found = exact_quantiles(long, [q])
    return {c: (found[c][0] if c in found else None) for c in columns}


def trim_outliers(df: DataFrame, columns: list[str] | None = None, q: float = 0.95) -> tuple[DataFrame, dict]:
    """Keep rows strictly below every listed column's ``q``-quantile.

    All cuts come from the untrimmed input; a NULL in a listed column drops
    the row.  Returns the kept rows and the cuts.
    """
    columns = columns or ["Fuel_txn_cnt"]
    cuts = quantile_cuts(df, columns, q)
    cond = F.lit(True)
    for c in columns:
        cut = cuts[c]
        cond = cond & (F.lit(False) if cut is None else (F.col(c).isNotNull() & (F.col(c).cast("double") < F.lit(float(cut)))))
    return df.filter(cond), cuts


# ---------------------------------------------------------------- logs
def all_ones_flags(df: DataFrame, columns: list[str]) -> dict[str, bool]:
    """Whether every row of each column equals 1 (a NULL or an empty table gives False)."""
    row = df.agg(*[F.bool_and(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in columns]).first()
    return {c: bool(row[c]) if row is not None and row[c] is not None else False for c in columns}


def log_sql(column: str, all_ones: bool, zero_fill: bool = False) -> str:
    """``ln(x)``, or ``ln(x + 1)`` for an all-one column; 0 for x = 0; NULL for x < 0."""
    x = f"CAST({quote(column)} AS DOUBLE)"
    if zero_fill:
        x = f"coalesce({x}, CAST(0 AS DOUBLE))"
    inner = f"({x} + CAST(1 AS DOUBLE))" if all_ones else x
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {x} < 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN {inner} = 0 THEN CAST(0 AS DOUBLE) ELSE ln({inner}) END"
    )


def log_transform(df: DataFrame, columns: list[str] | None = None, key: str = "customer_id") -> DataFrame:
    """Each column ``c`` becomes ``c_log``, with flags fitted on ``df``."""
    columns = columns or LOGGED_FEATURES
    flags = all_ones_flags(df, columns)
    return df.select(key, *[F.expr(log_sql(c, flags[c])).alias(f"{c}_log") for c in columns])


# ---------------------------------------------------------------- one-hot
def indicator_name(column: str, value: str) -> str:
    """``<column>_<value>`` with dots removed and spaces turned into underscores."""
    return f"{column}_{value}".replace(".", "").replace(" ", "_")


def indicator_sql(column: str, value: str) -> str:
    return f"CAST(({quote(column)} <=> {sql_text(value)}) AS INT)"


def one_hot(df: DataFrame, vocabulary: dict[str, list[str]] | None = None, key: str = "customer_id") -> DataFrame:
    """One 0/1 int column per declared value; NULL or undeclared values give all zeros."""
    vocabulary = vocabulary or ONE_HOT_VALUES
    cols = []
    names = set()
    for column, values in vocabulary.items():
        for value in values:
            name = indicator_name(column, value)
            if name in names:
                raise ValueError(f"indicator name collision: {name}")
            names.add(name)
            cols.append(F.expr(indicator_sql(column, value)).alias(name))
    return df.select(key, *cols)


# ---------------------------------------------------------------- split
def stratified_split(
    df: DataFrame,
    key: str = "customer_id",
    label: str = "churn",
    test: float = 0.3,
    seed: int = 100,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping each class's share, by seed.

    Within each class rows are ordered by ``h(seed, 'split', key)`` and then by
    key; the first ``round(test * n)`` (halves up) are 'test'.  The positions
    come from ``hashed_row_index``, so no task holds a whole class.
    """
    indexed = hashed_row_index(df, key, seed=seed, salt="split", group=label)
    frac = Decimal(str(test))
    # round(test * n) with halves up, in exact decimal arithmetic
    n_test = F.floor(F.col("_group_size") * F.lit(frac) + F.lit(Decimal("0.5")))
    split = F.when(F.col("_idx") < n_test, F.lit("test")).otherwise(F.lit("train"))
    return indexed.select(*df.columns, split.alias("split"))


# ---------------------------------------------------------------- scaling
def mean_and_deviation(df: DataFrame, exprs: dict[str, str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population deviation (0 taken as 1) of each SQL expression's non-NULL values."""
    aggs = []
    for name, e in exprs.items():
        aggs += [F.avg(F.expr(e)).alias(f"{name}__m"), F.stddev_pop(F.expr(e)).alias(f"{name}__s")]
    row = df.agg(*aggs).first()
    out = {}
    for name in exprs:
        m, s = row[f"{name}__m"], row[f"{name}__s"]
        out[name] = (m, 1.0 if (s is None or s == 0) else s)
    return out


def scaled_sql(expr: str, mean: float | None, dev: float) -> str:
    if mean is None:
        return "CAST(NULL AS DOUBLE)"
    return f"(({expr}) - {sql_double(mean)}) / {sql_double(dev)}"


def standard_scale(train: DataFrame, df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """``(x - mean) / deviation`` with statistics from ``train`` only; NULL stays NULL."""
    exprs = {c: f"CAST({quote(c)} AS DOUBLE)" for c in columns}
    stats = mean_and_deviation(train, exprs)
    return df.select(*keep, *[F.expr(scaled_sql(exprs[c], *stats[c])).alias(c) for c in columns])


# ---------------------------------------------------------------- weights
def class_weights(train: DataFrame, label: str = "churn", positive: str = "Y", negative: str = "N") -> DataFrame:
    """Ratio and balanced class weights from training rows, as four rows."""
    n_pos = F.count_if(F.col(label) == F.lit(positive)).cast("double")
    n_neg = F.count_if(F.col(label) == F.lit(negative)).cast("double")
    n = n_pos + n_neg
    agg = train.agg(n_pos.alias("p"), n_neg.alias("q"), n.alias("n"))
    p, q, n = F.col("p"), F.col("q"), F.col("n")
    rows = [
        ("ratio", positive, F.when((p > 0) & (q > 0), q / p)),
        ("ratio", negative, F.lit(1.0)),
        ("balanced", positive, F.when(p > 0, n / (2 * p))),
        ("balanced", negative, F.when(q > 0, n / (2 * q))),
    ]
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("mode"), F.lit(c).alias("churn"), w.cast("double").alias("weight")) for m, c, w in rows])
        ).alias("r")
    ).select("r.mode", "r.churn", "r.weight")


def class_weight_values(train: DataFrame, label: str = "churn") -> dict[tuple[str, str], float | None]:
    return {(r["mode"], r["churn"]): r["weight"] for r in class_weights(train, label).collect()}


# ---------------------------------------------------------------- the model input
@dataclass
class Preparation:
    """Fitted preparation of feature rows into model predictors."""

    log_flags: dict[str, bool]
    vocabulary: dict[str, list[str]]
    stats: dict[str, list]
    trim_cuts: dict[str, float | None] = field(default_factory=dict)
    plain: list[str] = field(default_factory=lambda: list(PLAIN_PREDICTORS))
    logged: list[str] = field(default_factory=lambda: list(LOGGED_FEATURES))

    @property
    def predictors(self) -> list[str]:
        names = list(self.plain) + [f"{c}_log" for c in self.logged]
        for column, values in self.vocabulary.items():
            names += [indicator_name(column, v) for v in values]
        return names

    def raw_sql(self) -> dict[str, str]:
        """Each predictor before scaling, as a SQL expression over feature rows."""
        exprs = {c: f"CAST({quote(c)} AS DOUBLE)" for c in self.plain}
        for c in self.logged:
            exprs[f"{c}_log"] = log_sql(c, self.log_flags.get(c, False), zero_fill=c in MONTHLY_AVERAGES)
        for column, values in self.vocabulary.items():
            for v in values:
                exprs[indicator_name(column, v)] = f"CAST({indicator_sql(column, v)} AS DOUBLE)"
        return exprs

    def scaled_sql(self, fill_nulls: bool = False) -> dict[str, str]:
        raw = self.raw_sql()
        out = {}
        for name in self.predictors:
            mean, dev = self.stats[name]
            e = scaled_sql(raw[name], mean, dev)
            out[name] = f"coalesce({e}, CAST(0 AS DOUBLE))" if fill_nulls else e
        return out

    def apply(self, df: DataFrame, keep: list[str], prefix: str = "") -> DataFrame:
        """Feature rows to scaled predictors (NULL kept), next to the ``keep`` columns."""
        return df.select(*keep, *[F.expr(e).alias(prefix + n) for n, e in self.scaled_sql().items()])

    def transformer(self, prefix: str = "p_") -> SQLTransformer:
        """A saveable stage adding the scaled predictors (NULL filled with the mean, 0)."""
        parts = [f"{e} AS {quote(prefix + n)}" for n, e in self.scaled_sql(fill_nulls=True).items()]
        return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Preparation":
        return cls(**json.loads(text))


def fit_preparation(
    train: DataFrame,
    vocabulary: dict[str, list[str]] | None = None,
    trim_cuts: dict | None = None,
    logged: list[str] | None = None,
) -> Preparation:
    """Fit log flags and scaling statistics on training feature rows only."""
    logged = logged or LOGGED_FEATURES
    vocabulary = vocabulary or ONE_HOT_VALUES
    flags = all_ones_flags(train, logged)
    unscaled = Preparation(log_flags=flags, vocabulary=vocabulary, stats={}, trim_cuts=trim_cuts or {}, logged=logged)
    stats = mean_and_deviation(train, unscaled.raw_sql())
    unscaled.stats = {k: [m, s] for k, (m, s) in stats.items()}
    return unscaled
