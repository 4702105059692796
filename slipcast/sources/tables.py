"""Readers for a folder of Parquet tables, one ``<name>.parquet`` per table, and file-order positions.

Some tables carry their time axis only as row order in the file (probe samples, the manifest).
``with_file_order`` attaches that order without sorting: Parquet gives every row its index in
its file (``_metadata.row_index``), files are ordered by path, and per-file row counts (a table
with one row per file) turn the pair into one dense position by a prefix sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows that a task gets on average, at most, when ``clustered`` deals them by key.
TASK_ROWS = 1 << 19
TABLES = ("runs", "acoustic_samples", "probe_samples", "manifest")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder. Columns are pruned and filters pushed down by the scan itself."""
    return spark.read.parquet(table_path(folder, name))


def clustered(rows: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt to tasks by ``keys``; the number of tasks follows the size of ``source``, which they come from.

    The configured number of shuffle partitions stays the same for any table, so a task's memory would
    grow with the table, and Spark joins small partitions into tasks of tens of compressed megabytes, which
    are many rows of a signal. Only a table with no more than one task for each core is left to it.
    Counting a stored table reads its metadata only.
    """
    spark, tasks = rows.sparkSession, source.count() // TASK_ROWS
    few = tasks <= min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(*keys) if few else rows.repartition(tasks, *keys)


def read_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with its physical position attached, for tables whose row order is data.

    Adds ``_file`` (path) and ``_row`` (0-based row index within that file). Ordering by
    ``(_file, _row)`` reproduces file order whatever the split size or parallelism.
    """
    df = spark.read.parquet(path)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def with_file_order(df: DataFrame, name: str = "_pos") -> DataFrame:
    """Adds a dense 0-based position in file order to a frame from ``read_in_file_order``.

    The per-file counts are one row per file, so the prefix sum over them is tiny; the join back
    is on the file path and never moves the rows into file order physically.
    """
    files = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    return df.join(offsets, "_file", "inner").withColumn(name, F.col("_off") + F.col("_row")).drop("_off")
