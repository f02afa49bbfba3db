"""Place rows in shards by descending a weighted hash tree.

The tree has regions, racks and shards.  At each level every child draws a
number from the row's key, exponentially distributed with the child's weight as
its rate, and the smallest draw wins.  A row's way therefore depends on its key
and the tree alone.  When a weight changes, rows move only into or out of the
subtrees that hold it: all other draws stay as they were.

A shard that is added later gets a region of its own, so rows move only into it.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetchurn.llm.common import free_name, numbered

#: A tree as its leaves: (region, rack, shard number, weight).
Tree = list[tuple[str, str, int, float]]

SHARDS_PER_RACK, RACKS_PER_REGION = 4, 2


def even_tree(shards: int) -> Tree:
    """Shards 0 to ``shards - 1`` of equal weight, four to a rack and two racks to a region."""
    if shards < 1:
        raise ValueError("a tree needs at least one shard")
    racks = [s // SHARDS_PER_RACK for s in range(shards)]
    return [(f"region{r // RACKS_PER_REGION}", f"rack{r}", s, 1.0) for s, r in enumerate(racks)]


def with_one_more(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` and the next shard, in a region of its own."""
    shard = max(s for _, _, s, _ in tree) + 1
    return [*tree, (f"added{shard}", f"added{shard}", shard, weight)]


def _children(tree: Tree) -> Column:
    """Map from each node's path to its children: path and total weight."""
    below: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for region, rack, shard, weight in tree:
        if weight > 0:
            path = ""
            for step in (region, rack, str(shard)):
                below[path][f"{path}/{step}"] += weight
                path = f"{path}/{step}"
    if not below:
        raise ValueError("no shard has a positive weight")
    pairs = []
    for path, children in below.items():
        nodes = [F.struct(F.lit(c).alias("path"), F.lit(w).alias("weight")) for c, w in children.items()]
        pairs += [F.lit(path), F.array(*nodes)]
    return F.create_map(*pairs)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number that ``key`` leads to; null keys lead to one like any other."""
    children = _children(tree)
    name = F.coalesce(key.cast("string"), F.lit(""))

    def draw(child: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(name, child["path"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child["path"].alias("path"))

    node = F.lit("")
    for _level in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(children, node), draw))["path"]
    return F.substring_index(node, "/", -1).cast("int")


def with_shard(df: DataFrame, tree: Tree, key: str = "doc_id", into: str = "shard") -> DataFrame:
    """``df`` with its shard number in the new column ``into`` (underscores added if taken)."""
    return df.withColumn(free_name(df, into), shard_of(F.col(key), tree))


def sharded(docs: DataFrame, tree: Tree, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's place: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 16 (null text: 16, checksum 0);
    ``slot`` counts from 0 without gaps in each shard; ``grown_shard`` is the
    shard once one more is added.  ``law`` is ``key``: the id and the tree decide.
    Rows with equal ids share a shard and take separate slots.
    """
    placed = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(16)).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
        shard_of(F.col(doc_id), tree).alias("shard"),
        shard_of(F.col(doc_id), with_one_more(tree)).alias("grown_shard"),
    )
    return numbered(placed, ["shard"], ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
