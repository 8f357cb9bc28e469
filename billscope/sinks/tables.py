"""Table writers.

Executors write their own partitions; nothing passes through the Spark driver.
Every writer overwrites whole tables (or, for partitioned tables, whole
partitions), so reruns never leave old rows behind.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from billscope.session import checkpoint_dir
from billscope.sources.csv import CSV_OPTIONS


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint folder.

    A local-mode session without one gets a fresh temporary folder; a
    cluster session must name a shared ``spark.checkpoint.dir``.
    """
    root = checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="billscope-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic: bool = False) -> int:
    """Write ``df`` as Parquet at ``path``, replacing the table (or, with
    ``dynamic``, only the partitions present in ``df``).  Returns the number
    of rows written, counted during the write itself."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return int(obs.get["rows"])


def store_table(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once: write it as Parquet to a new folder under the work
    root and return the table read back.  Cuts the lineage, and every executor
    can read the result again after another one is lost."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV with a header; read back with
    :func:`billscope.sources.read_csv_table`.  Returns rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
        .options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def write_named_table(df: DataFrame, root: str, name: str) -> tuple[int, int]:
    """Write a flat table under ``root/name`` as CSV with a header row,
    replacing any earlier table of that name.  Returns (rows, columns)."""
    rows = write_csv_table(df, f"{root.rstrip('/')}/{name}")
    return rows, len(df.columns)


def publish_tables(spark: SparkSession, destinations: dict[str, tuple[str, dict[str, DataFrame]]]) -> DataFrame:
    """Write each named table of each destination and report what was
    written: workbook, name, rows, columns and cells = (rows + 1) x columns.

    ``destinations`` maps a workbook name to (its own output folder,
    {table name: DataFrame}).  Tables are written one after another; each
    write is a distributed job.
    """
    report = []
    for workbook, (folder, tables) in destinations.items():
        for name, df in tables.items():
            rows, cols = write_named_table(df, folder, name)
            report.append((workbook, name, rows, cols, (rows + 1) * cols))
    return spark.createDataFrame(
        report, "workbook string, name string, rows bigint, columns int, cells bigint")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
