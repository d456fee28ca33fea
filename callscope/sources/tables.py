"""The landed dialler exports.

The landing area keeps one row per exported CSV file (``export_files``) and
one row per data line of each file, already split into its fields
(``call_records``), plus the fixed ``dialer_vocabulary``. This module reads
those three tables from a folder of Parquet files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_FILES_COLUMNS = ("file_id", "path", "modified_at", "size_bytes", "encoding", "header")
CALL_RECORDS_COLUMNS = ("file_id", "line_no", "fields")


@dataclass(frozen=True)
class LandedExports:
    export_files: DataFrame
    call_records: DataFrame
    vocabulary: DataFrame


def normalize_export_files(df: DataFrame) -> DataFrame:
    """Project the export file rows, modification time as a wall-clock value."""
    return df.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("path").cast("string").alias("path"),
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.col("encoding").cast("string").alias("encoding"),
        F.col("header").cast("array<string>").alias("header"),
    )


def normalize_call_records(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("fields").cast("array<string>").alias("fields"),
    )


def read_landed(spark: SparkSession, folder: str) -> LandedExports:
    """Read ``export_files``, ``call_records`` and ``dialer_vocabulary`` from ``folder``."""
    base = folder.rstrip("/")
    return LandedExports(
        export_files=normalize_export_files(spark.read.parquet(f"{base}/export_files.parquet")),
        call_records=normalize_call_records(spark.read.parquet(f"{base}/call_records.parquet")),
        vocabulary=spark.read.parquet(f"{base}/dialer_vocabulary.parquet"),
    )
