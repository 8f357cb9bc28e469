"""Tables that grow by small files and are put together when they are read.

A batch writes its rows to a folder of its own in each table and then one log entry, which makes
them count.  Nothing stored is rewritten, so a late bill costs one small file per
table, and a batch stopped at any point leaves the tables as they were; run again, it
writes to a fresh folder.  A batch whose id is in the log is skipped.

Reading many small files is slow, so compaction merges recent folders into one, which
takes their place by a log entry too.  Replaced folders are never read again and are
left for the storage's own clean-up; :meth:`AppendedTables.replaced` lists them.

One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StructType

from billscope.sinks.tables import path_exists, write_table

LOG_SCHEMA = "batch string, folder string, high_water timestamp, rows long, replaces array<string>"
#: A folder is merged with the newer ones unless it has so many times their rows.
LARGER = 4


class AppendedTables:
    """Tables under ``root`` that take batches together: a name maps to the schema
    and the partition column, or None."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[StructType, str | None]]):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), tables

    def log(self) -> list[Row]:
        """Committed batches and compactions: one small row each."""
        if not path_exists(self.spark, f"{self.root}/_log"):
            return []
        return self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log").collect()

    def replaced(self) -> set[str]:
        """Folders within the tables that a compaction has replaced."""
        return {folder for entry in self.log() for folder in entry.replaces or ()}

    def _current(self) -> list[Row]:
        log = self.log()
        gone = {folder for entry in log for folder in entry.replaces or ()}
        return [entry for entry in log if entry.folder not in gone]

    def committed(self, batch: str) -> bool:
        return path_exists(self.spark, f"{self.root}/_log/entry={batch}/_SUCCESS")

    def high_water(self):
        """Greatest high-water mark committed so far, or None."""
        return max((e.high_water for e in self.log() if e.high_water is not None), default=None)

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema, _ = self.tables[name]
        if not folders:
            # The filter tells the optimizer that there are no rows, which saves joins with them.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        base = f"{self.root}/{name}"
        return self.spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{f}" for f in folders)).select(*schema.fieldNames())

    def read(self, name: str) -> DataFrame:
        """All committed rows of a table; the caller adds up or picks what counts."""
        return self._read(name, [entry.folder for entry in self._current()])

    def _add(self, entry: str, fill: Callable[[Callable[[str, DataFrame], DataFrame]], None], high_water, replaces: list[str]) -> None:
        folder, rows = f"rows={uuid.uuid4().hex}", []

        def write(name: str, df: DataFrame) -> DataFrame:
            schema, part = self.tables[name]
            rows.append(write_table(df.select(*schema.fieldNames()), f"{self.root}/{name}/{folder}", [part] if part else None))
            return self._read(name, [folder])

        fill(write)
        self.spark.createDataFrame([(entry, folder, high_water, sum(rows), replaces)], LOG_SCHEMA).coalesce(1) \
            .write.mode("overwrite").json(f"{self.root}/_log/entry={entry}")

    def apply(self, batch: str, fill: Callable[[Callable[[str, DataFrame], DataFrame]], None], high_water=None) -> bool:
        """Add a batch exactly once; False if it was committed before.  ``fill`` gets a
        function that writes rows to a table and returns them as stored, and must call
        it once for every table.  Each task writes a file per partition value it holds, so
        rows should come evenly spread, as from a ``groupBy``."""
        if self.committed(batch):
            return False
        self._add(batch, fill, high_water, [])
        return True

    def compact(self, merge: dict[str, Callable[[DataFrame], DataFrame]]) -> int:
        """Merge the smaller folders into one, by a function per table, and return how
        many there were.  A large folder stays until the newer ones have grown to a
        fair part of it, so a row is rewritten a few times only, however many batches come."""
        chosen, rows = [], 0
        for entry in sorted(self._current(), key=lambda e: e.rows):
            if len(chosen) > 1 and entry.rows > LARGER * rows:
                break
            chosen.append(entry.folder)
            rows += entry.rows
        if len(chosen) < 2:
            return 0

        def fill(write: Callable[[str, DataFrame], DataFrame]) -> None:
            for name, together in merge.items():
                write(name, together(self._read(name, chosen)))

        self._add(f"compaction-{uuid.uuid4().hex}", fill, None, chosen)
        return len(chosen)
