"""Find faults in conversations and repair them with the cheapest edits.

Rows are blank, duplicate (the same role and text came earlier) or truncated (no
full stop, exclamation or question mark at the end).  The repair deletes blank and
duplicate rows and makes the roles alternate; ``lightest_edits`` says which edits
are cheapest.

A conversation of any length is cut into blocks of rows.  Each block is solved for
every state it may start in, and the blocks' solutions are joined, a bounded number
at a time, until one is left.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetchurn.llm.common import kept, numbered
from fleetchurn.llm.lightest_edits import NOTHING, Links, lightest, row_links, whole

BLOCK_ROWS = 1024
#: Blocks joined at a time.
FAN_IN = 64

_ALTERNATING = {"su", "ua", "au"}


def placed_rows(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place``: the rows of each conversation, counted from 0.

    They go by turn, those without one first, and within a turn by role and text.
    A null role or text counts as empty; rows without a conversation are left out.
    """
    filled = rows.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("turn").isNotNull().alias("has_turn"),
    )
    return numbered(filled, ["conv_id"], ["has_turn", "turn"], ties=("role", "text")).drop("has_turn")


def fault_marks(placed: DataFrame) -> DataFrame:
    """``conv_id, place, turn, initial, fault`` of every placed row; only a row's first fault counts."""
    same = ["conv_id", "place"]
    firsts = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("is_first").isNull(), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    narrow = placed.select(*same, "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), last.alias("last"))
    # no two rows share a conversation and a place, so a long conversation spreads evenly
    return narrow.join(firsts.select(*same, F.lit(True).alias("is_first")), same, "left").select(
        *same, "turn", "initial", fault.alias("fault")
    )


def _as_text(links: Links) -> str:
    return json.dumps([[*states, *way] for states, way in links.items()])


def _from_text(text: str) -> Links:
    return {(p, q): (cost, edits) for p, q, cost, edits in json.loads(text)}


def _solved(groups: DataFrame) -> DataFrame:
    """One block for each group of ``parts``: rows (initial, fault) or smaller blocks (ends, illegal, links)."""
    of_rows = "initial" in groups.schema["parts"].dataType.elementType.names

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block, parts in zip(batch.column("block").to_pylist(), batch.column("parts").to_pylist(), strict=True):
                if of_rows:
                    ends = [p["initial"] * 2 for p in parts]
                    links = [row_links(p["initial"], p["fault"]) for p in parts]
                else:
                    ends = [p["ends"] for p in parts]
                    links = [_from_text(p["links"]) for p in parts]
                illegal = sum(a[1] + b[0] not in _ALTERNATING for a, b in zip(ends, ends[1:]))
                illegal += sum(p.get("illegal", 0) for p in parts)
                # a conversation's first block starts from nothing
                ways = lightest(links) if block else lightest(links, (NOTHING,))
                found.append((block, ends[0][0] + ends[-1][1], illegal, _as_text(ways)))
            columns = [batch.column("conv_id"), *map(pa.array, zip(*found, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "block", "ends", "illegal", "links"])

    kind = groups.schema["conv_id"].dataType.simpleString()
    return groups.mapInArrow(solved, f"conv_id {kind}, block long, ends string, illegal long, links string")


def _grouped(parts: DataFrame, order: str, size: int, columns: list[str]) -> DataFrame:
    """``parts`` of a conversation in order, ``size`` of them to a block."""
    listed = F.sort_array(F.collect_list(F.struct(order, *columns)))
    return parts.groupBy("conv_id", F.floor(F.col(order) / size).alias("block")).agg(listed.alias("parts"))


def repairs(marks: DataFrame) -> DataFrame:
    """Per conversation: its faults, and the cheapest repair.

    ``gaps`` are the turn numbers missing between the first and the last, ``illegal``
    the neighbours whose roles do not follow each other, ``cost`` and ``audit`` the
    repair and the initials of its edits.  Takes ``fault_marks``.
    """

    def count(fault: str):
        return F.count_if(F.col("fault") == fault).alias(fault)

    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marks.groupBy("conv_id").agg(
        F.coalesce(turns, F.lit(0)).alias("gaps"), count("blank"), count("duplicate"), count("truncated")
    )
    letters = marks.select("conv_id", "place", "initial", F.coalesce(F.substring("fault", 1, 1), F.lit("-")).alias("fault"))
    blocks = kept(_solved(_grouped(letters, "place", BLOCK_ROWS, ["initial", "fault"])))
    while (blocks.agg(F.max("block")).first()[0] or 0) > 0:
        blocks = kept(_solved(_grouped(blocks, "block", FAN_IN, ["ends", "illegal", "links"])))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [whole(_from_text(links)) for links in batch.column("links").to_pylist()]
            columns = [batch.column("conv_id"), batch.column("illegal"), *map(pa.array, zip(*ways, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "illegal", "cost", "audit"])

    kind = marks.schema["conv_id"].dataType.simpleString()
    found = blocks.mapInArrow(chosen, f"conv_id {kind}, illegal long, cost long, audit string")
    return counts.join(found, "conv_id")


def repaired_rows(placed: DataFrame, report: DataFrame) -> DataFrame:
    """``conv_id, position, role, text, edit``: the rows of the repaired conversations, counted from 0."""

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, audit in enumerate(batch.column("audit").to_pylist()):
                initials = np.frombuffer(audit.encode(), dtype="S1")
                place = np.where(initials == b"I", -1, np.cumsum(initials != b"I") - 1)
                stays = initials != b"D"
                # an odd number of rows begins with the system's
                position = np.arange(stays.sum())
                role = np.array(["user", "assistant"])[(position - stays.sum() % 2) % 2]
                columns = {
                    "conv_id": batch.column("conv_id").take(pa.array(np.full(len(position), row))),
                    "position": pa.array(position),
                    "place": pa.array(place[stays]),
                    "new_role": pa.array(role.tolist(), pa.string()),
                    "edit": pa.array(initials[stays].astype(str).tolist(), pa.string()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    kind = report.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, position long, place long, new_role string, edit string"
    edits = report.select("conv_id", "audit").mapInArrow(steps, schema)
    return edits.join(placed.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id",
        "position",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "edit",
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the SHA-256 of each conversation's ``role:text``, joined by newlines.

    A digest needs the rows in order, so each conversation passes through one task, as
    a stream: no more than a batch of its rows is in memory.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id = digest = None
        for batch in batches:
            ids, finished = batch.column("conv_id"), []
            for position, conversation, line in zip(*(batch.column(c).to_pylist() for c in ("position", "conv_id", "line")), strict=True):
                if position:
                    digest.update(b"\n")
                else:
                    finished += [(open_id, digest.hexdigest())] if digest else []
                    open_id, digest = conversation, hashlib.sha256()
                digest.update(line.encode("utf-8", "replace"))
            yield as_batch(finished, ids.type)
        if digest:
            yield as_batch([(open_id, digest.hexdigest())], ids.type)

    def as_batch(finished: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([f[0] for f in finished], kind), pa.array([f[1] for f in finished], pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "repaired_sha256"])

    lines = rows.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(digested, f"conv_id {kind}, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text, for every distinct ``conv_id`` of ``conversations``.

    ``rows`` hold ``conv_id, turn, role, text``.  A conversation without rows has
    zeros, no edits and the digest of an empty text.
    """
    placed = placed_rows(rows)
    report = kept(repairs(kept(fault_marks(placed))))
    digests = conversation_digests(repaired_rows(placed, report))
    every = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    found = every.join(report, "conv_id", "left").join(digests, "conv_id", "left")
    return found.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
