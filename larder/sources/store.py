"""A folder of warehouse tables with versioned writes and saved cursors.

Each write lands in a new version folder and becomes visible only when a
small commit file naming it is created; readers take the newest commit. The
commit is written after the data, and cursors are written after the commits
of the tables they describe, so a stopped run leaves either the old or the
new state and a rerun repeats harmlessly. File operations go through the
Hadoop FileSystem of the path, so the folder may live on any cluster storage.
One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from larder.operators.quality import observed, require_none

#: Takes a third less room than Spark's usual compression for the JSON texts that staging and logs keep.
COMPRESSION = "zstd"

#: Splits a table into parts that are overwritten on their own; not one of its columns to readers.
PART = "part_no"


def _encode(value):
    if isinstance(value, datetime):
        return {"$ts": value.isoformat(sep=" ")}
    if isinstance(value, date):
        return {"$d": value.isoformat()}
    if isinstance(value, (list, tuple)):
        return [_encode(v) for v in value]
    return value


def _decode(value):
    if isinstance(value, dict) and "$ts" in value:
        return datetime.fromisoformat(value["$ts"])
    if isinstance(value, dict) and "$d" in value:
        return date.fromisoformat(value["$d"])
    if isinstance(value, list):
        return [_decode(v) for v in value]
    return value


class TableStore:
    """Versioned Parquet tables and JSON cursors under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)

    # -- low-level files ----------------------------------------------------
    def _list(self, folder: str) -> list[str]:
        p = self._Path(folder)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p))

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            lines = []
            while True:
                line = reader.readLine()
                if line is None:
                    break
                lines.append(line)
            return "\n".join(lines)
        finally:
            reader.close()

    def _next_seq(self, folder: str) -> str:
        names = [n for n in self._list(folder) if n.isdigit()]
        return f"{(int(names[-1]) + 1) if names else 1:012d}"

    # -- tables -----------------------------------------------------------------
    def table_path(self, table: str) -> str | None:
        """Folder of the committed version of ``table`` (None when never written)."""
        commits = [n for n in self._list(f"{self.root}/{table}/_commits") if n.isdigit()]
        if not commits:
            return None
        version = self._read_text(f"{self.root}/{table}/_commits/{commits[-1]}").strip()
        return f"{self.root}/{table}/{version}"

    def exists(self, table: str) -> bool:
        return self.table_path(table) is not None

    def read(self, table: str) -> DataFrame | None:
        path = self.table_path(table)
        return None if path is None else self.spark.read.parquet(path).drop(PART)

    def read_or(self, table: str, empty: DataFrame) -> DataFrame:
        df = self.read(table)
        return empty if df is None else df

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
              rules: Mapping[str, Column] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``table``, commit it and return the committed rows.

        Rows that break one of ``rules`` are counted while they are written; if
        there are any, the version is not committed and the table stays as it was.
        """
        version = f"v-{uuid.uuid4().hex}"
        if rules:
            df, counts = observed(df, rules)
        path = f"{self.root}/{table}/{version}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if partition_by and not any("=" in name for name in self._list(path)):
            # Spark writes no file, and so no schema, for a partitioned table without rows.
            df.limit(0).write.mode("append").parquet(path)
        if rules:
            require_none(counts)
        commits = f"{self.root}/{table}/_commits"
        self._write_text(f"{commits}/{self._next_seq(commits)}", version)
        return self.spark.read.parquet(path)

    # -- append-only logs ---------------------------------------------------------
    def append(self, table: str, df: DataFrame) -> None:
        """Add ``df`` as one more part of an append-only log table."""
        part = f"p-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(f"{self.root}/{table}/{part}")
        commits = f"{self.root}/{table}/_commits"
        self._write_text(f"{commits}/{self._next_seq(commits)}", part)

    def read_log(self, table: str, schema=None) -> DataFrame | None:
        """All committed parts of a log table (None when nothing was appended)."""
        folder = f"{self.root}/{table}/_commits"
        parts = [self._read_text(f"{folder}/{n}").strip() for n in self._list(folder) if n.isdigit()]
        if not parts:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f"{self.root}/{table}/{p}" for p in parts])

    # -- cursors ------------------------------------------------------------------
    def cursor(self, load: str, default=None):
        names = [n for n in self._list(f"{self.root}/_cursors/{load}") if n.isdigit()]
        if not names:
            return default
        return _decode(json.loads(self._read_text(f"{self.root}/_cursors/{load}/{names[-1]}")))

    def save_cursor(self, load: str, value) -> None:
        folder = f"{self.root}/_cursors/{load}"
        self._write_text(f"{folder}/{self._next_seq(folder)}", json.dumps(_encode(value)))
