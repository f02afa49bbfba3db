"""Allow and block rules for urls, matched by a sorted sweep over hosts.

A host is written with its labels reversed (``www.example.org`` becomes
``org example www``), so all subdomains of a rule's host form one interval of
the sorted keys.  Rule hosts and page hosts are sorted together and swept once:
where an interval opens, its rules go on the stack; where it closes, the rules
around it hold again.  Every page host takes the stack at its place, and the
longest rule on it whose path fits decides.

The sweep runs over distinct hosts in range partitions, so a host with very
many pages is one entry, and a partition starts with the stack that the
previous ones left.  Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetchurn.llm.common import kept

#: Scheme, host and path of a url; query and fragment are left out.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ends each label of a key, and the next character, which ends its interval.
_SEP, _AFTER = "\x01", "\x02"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """A table of rules from pairs such as ``("example.org/private/", "block")``."""
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules])
    return spark.range(1).select(F.inline(rows))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, _SEP), F.lit(_SEP))


def _boundaries(rules: DataFrame) -> DataFrame:
    """(key, stack): where an interval opens or closes, and the rules that hold from there on."""
    parsed = rules.where(F.col("rule").isNotNull()).select(
        "rule",
        "verdict",
        F.translate(F.substring_index("rule", "/", 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1).alias("path"),
    )
    entry = F.struct(
        (-F.length("rule")).alias("shorter"),
        (-F.length("host")).alias("wider"),
        F.when(F.col("verdict") == "block", 0).otherwise(1).alias("milder"),
        "rule",
        "verdict",
        "path",
        "host",
    )
    own = parsed.where("host <> ''").groupBy("host").agg(F.array_sort(F.collect_set(entry)).alias("own"))
    own = own.withColumn("labels", _labels(F.col("host"))).withColumn("key", _key(F.col("labels")))
    around = own.select(
        "key",
        F.explode(F.transform(F.sequence(F.lit(1), F.size("labels")), lambda k: _key(F.slice("labels", 1, k)))).alias(
            "outer"
        ),
    )
    stacks = (
        around.join(own.select(F.col("key").alias("outer"), "own"), "outer")
        .groupBy("key")
        .agg(
            F.array_sort(F.flatten(F.collect_list("own"))).alias("stack"),
            F.array_sort(F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("own"))))).alias("rest"),
        )
    )
    closes = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit(_AFTER))
    return stacks.select("key", "stack").union(stacks.select(closes, "rest"))


def _swept(hosts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """(host, stack) for each host: the rules of the last boundary at or before its key."""
    kind = boundaries.schema["stack"].dataType
    entries = boundaries.select("key", F.lit(0).alias("turn"), "stack", F.lit(None).cast("string").alias("host")).union(
        hosts.select(_key(_labels(F.col("host"))), F.lit(1), F.lit(None).cast(kind), "host")
    )
    ranged = kept(entries.repartitionByRange("key", "turn").withColumn("part", F.spark_partition_id()))
    # one row per partition: the stack it hands on
    left = ranged.groupBy("part").agg(F.max_by("stack", F.when(F.col("turn") == 0, F.col("key"))).alias("stack"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select(
        F.lit("").alias("key"),
        F.lit(-1).alias("turn"),
        F.last("stack", ignorenulls=True).over(earlier).alias("stack"),
        F.lit(None).cast("string").alias("host"),
        "part",
    )
    sweep = Window.partitionBy("part").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.union(carried)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where("turn = 1 and size(stack) > 0")
        .select("host", "stack")
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` has columns ``rule`` (host, then path, such as ``example.org/en/``)
    and ``verdict``.  A rule fits its host and all subdomains where the url's path
    starts with the rule's.  The longest rule wins; between equally long ones the
    longer host, then ``block``.  Where none fits, ``rule`` is null and the
    verdict is ``default``.  Null urls and those without ``://`` have an empty
    host and path and fit no rule.  Repeated rows are judged each.
    """
    parsed = pages.select(
        F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    hosts = parsed.where("host <> ''").select("host").distinct()
    stacks = _swept(hosts, _boundaries(rules))
    fits = F.get(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])), 0)
    return (
        parsed.join(stacks, "host", "left")
        .withColumn("hit", fits)
        .select(
            "page_id",
            "host",
            "path",
            F.col("hit.rule").alias("rule"),
            F.coalesce("hit.verdict", F.lit(default)).alias("verdict"),
        )
    )
