"""Exactly-once application of a batch to partitioned Parquet tables.

A batch carries, for each target table, the complete new content of every
partition it touches.  Applying it has three idempotent phases:

1. stage: write each table's new partitions under ``_staging/<batch>`` and
   then a ``_STAGED`` marker (skipped when the marker exists, so the staged
   content computed from the pre-batch state is never recomputed from a
   half-applied state);
2. apply: overwrite the touched partitions of each table from the staged
   copy (dynamic partition overwrite; safe to repeat);
3. log: record the batch and its high-water mark in its own log folder.

Dynamic overwrite only replaces partitions that receive rows, so callers
keep every touched partition non-empty (for example with rows that readers
filter out, such as a spend cell whose bill count fell to zero).

A batch whose id is in the log is skipped, so reruns and restarts neither
lose nor double updates.  Partitions not touched by a batch are never
rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from billscope.sinks.tables import path_exists, write_table

LOG_SCHEMA = "high_water timestamp, batch string"


class BatchTables:
    """A folder of partitioned tables updated together, batch by batch."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[StructType, str]]):
        """``tables`` maps a table name to (row schema, partition column)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, partitions: list | None = None) -> DataFrame:
        """Current content of a table (empty if never written), optionally
        only the listed partitions (pruned at the scan)."""
        schema, part = self.tables[name]
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        if partitions is not None:
            df = df.where(F.col(part).isin(partitions))
        return df.select(*schema.fieldNames())

    def _entry(self, batch: str) -> str:
        return f"{self.root}/_log/batch={batch}"

    def log(self) -> DataFrame:
        """Committed batches and their high-water marks (one folder each)."""
        if not path_exists(self.spark, f"{self.root}/_log"):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log")

    def committed(self, batch: str) -> bool:
        """Whether ``batch`` was applied: one existence check, however many
        batches the log holds."""
        return path_exists(self.spark, f"{self._entry(batch)}/_SUCCESS")

    def high_water(self):
        """Greatest high-water mark committed so far, or None."""
        return self.log().agg(F.max("high_water")).first()[0]

    def apply(self, batch: str, compute: Callable[[], dict[str, DataFrame]], high_water=None) -> bool:
        """Apply one batch exactly once; ``compute`` returns the new content of
        the touched partitions of each table.  Returns False if the batch
        was already committed."""
        if self.committed(batch):
            return False
        staging = f"{self.root}/_staging/{batch}"
        if not path_exists(self.spark, f"{staging}/_STAGED/_SUCCESS"):
            for name, df in compute().items():
                schema, part = self.tables[name]
                write_table(df.select(*schema.fieldNames()), f"{staging}/{name}", [part])
            self.spark.createDataFrame([(batch,)], "batch string").coalesce(1) \
                .write.mode("overwrite").json(f"{staging}/_STAGED")
        for name, (schema, part) in self.tables.items():
            if not path_exists(self.spark, f"{staging}/{name}/_SUCCESS"):
                continue
            staged = self.spark.read.schema(schema).parquet(f"{staging}/{name}")
            write_table(staged.select(*schema.fieldNames()), self.path(name), [part], dynamic=True)
        self.spark.createDataFrame([(high_water,)], "high_water timestamp").coalesce(1) \
            .write.mode("overwrite").json(self._entry(batch))
        return True

    def touched(self, df: DataFrame, column: str) -> list:
        """Distinct values of a partition column in a batch.  The values are
        bounded by the partitioning (calendar months or hash buckets)."""
        return [r[0] for r in df.select(column).distinct().collect()]
