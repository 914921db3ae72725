"""Staged sheets and stored tables kept as Parquet, one folder per table.

A staged sheet holds one row per workbook row, every cell as text, next to its
position (``src_file``, ``src_row``). Exact copies of a row (a workbook landed twice)
share that position, so each physical row also gets ``_row_id``: the hash of the Parquet
file it was read from and its index in that file. It is stable across recomputation and
repartitioning and only breaks ties between copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHEETS = ("institution_sheet", "hierarchy_sheet", "enrolment_sheet")
# Stored versions of four target tables, as earlier loads left them.
STORES = {
    "parcours": "track_store",
    "etudiants": "student_store",
    "inscriptions": "enrolment_store",
    "annees_universitaires": "year_store",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_sheet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A staged sheet with a per-row tiebreak ``_row_id`` taken from the file metadata."""
    return with_file_row_id(spark.read.parquet(table_path(folder, name)))


def with_file_row_id(df: DataFrame) -> DataFrame:
    """Add ``_row_id`` to a DataFrame read from Parquet: its file's hash and its place there."""
    row_id = F.struct(F.xxhash64(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.row_index").alias("row"))
    return df.withColumn("_row_id", row_id)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add ``_row_id`` when a sheet did not come from ``read_sheet`` (e.g. built in memory).

    The id then follows the DataFrame's partitioning, so persist such an input before
    using it in several places.
    """
    if "_row_id" in df.columns:
        return df
    return df.withColumn(
        "_row_id",
        F.struct(F.lit(0).cast("bigint").alias("file"), F.monotonically_increasing_id().alias("row")),
    )


def enrolment_order() -> Column:
    """Arrival order of enrolment rows: received_at, then src_file, then src_row."""
    return F.struct(F.col("received_at"), F.col("src_file"), F.col("src_row"), F.col("_row_id"))


def sheet_order() -> Column:
    """Order of rows in a single-file sheet: src_row, then src_file."""
    return F.struct(F.col("src_row"), F.col("src_file"), F.col("_row_id"))
