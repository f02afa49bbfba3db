"""Versioned tables with atomic replace and append, on any Hadoop file system.

Every write lands in a fresh folder ``<root>/<table>/<version>``.  Only after
Spark has committed the files is one row appended to the commit log
``<root>/_commits``; a table's contents are defined by that log.  Readers
therefore see the old table or the new one, never a mix, and a job stopped
half-way leaves only an unreferenced folder that the next run ignores.

A commit can cover several tables at once and carry a ``tag`` (a load batch, a
stream epoch, a pipeline stage).  Jobs look the tag up to skip work that is
already committed, which makes them safe to rerun after a stop.

Nothing is ever deleted: replaced versions stay on disk until an operator
removes them with the storage system's own retention tools.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetchurn.session import ensure_checkpoint_dir, store_root

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField(
            "entries",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("table_name", T.StringType(), False),
                        T.StructField("path", T.StringType(), False),
                        T.StructField("mode", T.StringType(), False),
                    ]
                )
            ),
            False,
        ),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")
        ensure_checkpoint_dir(spark)

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "TableStore":
        """The store of tables derived from one folder of raw extracts.

        Tables built from different extract folders live in separate
        namespaces of the session's store, so they never mix.
        """
        key = hashlib.md5(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, f"{store_root(spark)}/src-{key}")

    # ------------------------------------------------------------------ paths
    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def new_path(self, name: str) -> str:
        """A fresh, never used folder for a new version of ``name``."""
        return f"{self.root}/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    # ------------------------------------------------------------------ log
    def _log_rows(self) -> list[tuple[int, str | None, list[tuple[str, str, str]]]]:
        """All commits as (seq, tag, [(table, path, mode)]), oldest first.

        The log is commit metadata only.  It is read afresh each time, so commits
        by other writers count at once.  Only a missing folder is an empty log;
        one that cannot be read raises an error.
        """
        try:
            rows = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        return sorted(
            (r["seq"], r["tag"], [(e["table_name"], e["path"], e["mode"]) for e in r["entries"]]) for r in rows
        )

    def _entries(self, name: str) -> list[tuple[int, str, str]]:
        """(seq, path, mode) of every committed version of ``name``, oldest first."""
        return [(seq, p, m) for seq, _, entries in self._log_rows() for t, p, m in entries if t == name]

    def has_tag(self, tag: str) -> bool:
        """Whether a commit with this tag is already in the log."""
        return any(t == tag for _, t, _ in self._log_rows())

    def tags(self, prefix: str = "") -> set[str]:
        """All committed tags that start with ``prefix``."""
        return {t for _, t, _ in self._log_rows() if t is not None and t.startswith(prefix)}

    def commit(self, entries: Iterable[tuple[str, str, str]], tag: str | None = None) -> None:
        """Atomically publish already written folders as (table, path, mode) entries.

        ``mode`` is ``overwrite`` (the folder becomes the whole table) or
        ``append`` (the folder is added to the table's current contents).
        """
        row = (
            time.time_ns(),
            tag,
            [{"table_name": t, "path": p, "mode": m} for t, p, m in entries],
            _dt.datetime.now(tz=_dt.timezone.utc),
        )
        self.spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.log_path
        )

    # ------------------------------------------------------------------ tables
    def write_files(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a fresh version folder without publishing it."""
        path = self.new_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def overwrite(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        tag: str | None = None,
    ) -> DataFrame:
        """Replace the table ``name`` (schema included) and return the new contents."""
        path = self.write_files(df, name, partition_by)
        self.commit([(name, path, "overwrite")], tag=tag)
        return self.spark.read.parquet(path)

    def append(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        tag: str | None = None,
    ) -> str:
        """Add the rows of ``df`` to table ``name``; returns the written folder."""
        path = self.write_files(df, name, partition_by)
        self.commit([(name, path, "append")], tag=tag)
        return path

    def paths(self, name: str) -> list[str]:
        """Folders that make up the current contents of ``name``."""
        current: list[str] = []
        for _, path, mode in self._entries(name):
            if mode == "overwrite":
                current = [path]
            else:
                current.append(path)
        return current

    def exists(self, name: str) -> bool:
        return bool(self._entries(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current contents of ``name``.

        A table that was never written reads as empty when ``schema`` is given.
        """
        paths = self.paths(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no committed version of table {name!r} in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)
