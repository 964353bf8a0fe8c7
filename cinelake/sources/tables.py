"""Readers for the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.files import catalog_csv_scan

#: Name of the column :func:`read_ordered` adds: (file name, row index within the file).
FILE_ORDER = "_file_order"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet and keep each row's position in the files as ``_file_order``.

    Raw catalog files have no line number, but their row order is meaningful
    (a later line replaces an earlier one). Parquet's hidden ``_metadata``
    gives every row its file name and row index, which is stable across
    splits and task retries, unlike ``monotonically_increasing_id``.
    """
    df = spark.read.parquet(path)
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.struct(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias(FILE_ORDER),
    )


def read_ordered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw header CSV as text and keep each row's place as ``_file_order``.

    Quoted line breaks keep a file in one task, where generated ids grow with
    the line. They order the rows of a file, but are no row numbers.
    """
    df = catalog_csv_scan(spark, path)
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.struct(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("row")).alias(FILE_ORDER),
    )


def order_col() -> Column:
    return F.col(FILE_ORDER)
