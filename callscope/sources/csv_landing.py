"""Landing of raw dialler CSV exports into ``export_files`` and ``call_records``.

The exports are ``;``-separated files with one header row, in UTF-8 (with or
without a byte-order mark) or Latin-1. They come as bytes, either in a table or
from a folder, where Spark's ``binaryFile`` source lists them. Spark's CSV reader
wants one encoding and one header for all files and takes no bytes from a table,
so records and fields are found by patterns, as native expressions:

* records end at a line feed, with or without a carriage return; empty lines are
  skipped;
* a field that starts with ``"`` runs to its closing ``"`` and may hold ``;``,
  doubled quotes and line breaks; elsewhere quotes and backslashes are text;
* the header keeps its names exactly as written, a byte-order mark included;
  binding names to columns happens later, per file.

Each file is one row until its records are found, so one task reads a file
whole (up to 2 GiB). Spark's file listing leaves out names starting with ``_``
or ``.``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.joins import spread

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep long fields from backtracking.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}(?=;|\r?\n|\z)|(?:[^;\r\n]++|\r(?!\n))*+)'
_RECORD = rf'(?!\r?\n|\z){_FIELD}(?:;{_FIELD})*+'


def _without_scheme(root: str) -> str:
    return re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root.rstrip("/"))


def _relative_path(path: Column, root: str) -> Column:
    return F.regexp_replace(path, r"^.*?\Q" + _without_scheme(root) + r"\E/", "")


def _encoding(content: Column) -> Column:
    return (
        F.when(F.length(content) == 0, F.lit(None).cast("string"))
        .when(F.hex(F.substring(content, 1, 3)) == "EFBBBF", "utf-8-sig")
        .when(F.is_valid_utf8(content.cast("string")), "utf-8")
        .otherwise("latin-1")
    )


def _text(content: Column, encoding: Column) -> Column:
    """Decoded text without a byte-order mark."""
    return (
        F.when(encoding == "latin-1", F.decode(content, "ISO-8859-1"))
        .when(encoding == "utf-8-sig", F.make_valid_utf8(F.expr("substring(content, 4)").cast("string")))
        .otherwise(content.cast("string"))
    )


def split_fields(record: Column) -> Column:
    """The fields of one record, unquoted."""
    # With a ';' in front, every match consumes one, and an empty first field is kept.
    fields = F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(f";({_FIELD})"), 1)
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.rlike(rf"\A{_QUOTED}\z"), inner(f)).otherwise(f))


def _decoded(files: DataFrame) -> DataFrame:
    """Files with ``content`` turned into ``encoding, size_bytes, text``."""
    return files.withColumn("encoding", _encoding(F.col("content"))).withColumns({
        "size_bytes": F.length("content").cast("bigint"), "text": _text(F.col("content"), F.col("encoding")),
    }).drop("content")


def _with_mark(fields: Column) -> Column:
    """A header's names; after a byte-order mark, the first one starts with it."""
    marked = F.transform(fields, lambda name, i: F.when(i == 0, F.concat(F.lit(BYTE_ORDER_MARK), name)).otherwise(name))
    return F.when(F.col("encoding") == "utf-8-sig", marked).otherwise(fields)


def csv_records(files: DataFrame, key: str) -> DataFrame:
    """Every record of CSV files given as ``key, content``: ``key, line_no, fields, encoding, size_bytes``.

    Line 0 is the header; data lines count from 1. A file without records has
    a line 0 with null ``fields``. ``encoding`` is null for an empty file.
    """
    found = F.regexp_extract_all("text", F.lit(_RECORD), 0)
    records = _decoded(spread(files.select(key, "content"))).select(
        key, "encoding", "size_bytes", F.posexplode_outer(found).alias("line_no", "record"))
    fields = split_fields(F.col("record"))
    return records.select(
        key,
        F.coalesce(F.col("line_no"), F.lit(0)).cast("bigint").alias("line_no"),
        F.when(F.col("line_no") == 0, _with_mark(fields)).otherwise(fields).alias("fields"),
        "encoding",
        "size_bytes",
    )


def landed_files(files: DataFrame) -> DataFrame:
    """Rows of ``export_files`` for CSV files given as ``file_id, path, modified_at, content``."""
    header = F.regexp_extract("text", _RECORD, 0)
    return _decoded(files).select(
        F.col("file_id").cast("bigint"), "path", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        "size_bytes", "encoding", F.when(header != "", _with_mark(split_fields(header))).alias("header"))


def landed_lines(files: DataFrame) -> DataFrame:
    """Rows of ``call_records`` for CSV files given as ``file_id, content``."""
    return csv_records(files, "file_id").where("line_no > 0").select("file_id", "line_no", "fields")


def _listing(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """The CSV files under a folder, as ``file_id, path, modified_at, content``."""
    path = _relative_path(F.col("path"), root)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select(F.xxhash64(path).alias("file_id"), path.alias("path"), F.col("modificationTime").alias("modified_at"), "content")
    )


def csv_export_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """One row per CSV file under ``root``: id, relative path, time, size, encoding, header."""
    return landed_files(_listing(spark, root, glob))


def csv_call_records(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """One row per data line of every CSV file under ``root``: file id, line number, fields."""
    return landed_lines(_listing(spark, root, glob))


def land_csv_exports(spark: SparkSession, csv_root: str, landing_folder: str, vocabulary: DataFrame,
                     glob: str = "*.csv") -> str:
    """Write the landed tables for the CSV files under ``csv_root`` into ``landing_folder``.

    ``landing_folder`` must not exist yet; nothing is overwritten. Returns it,
    ready for every job that takes a landing folder.
    """
    out = landing_folder.rstrip("/")
    csv_export_files(spark, csv_root, glob).write.mode("errorifexists").parquet(f"{out}/export_files.parquet")
    csv_call_records(spark, csv_root, glob).write.mode("errorifexists").parquet(f"{out}/call_records.parquet")
    vocabulary.write.mode("errorifexists").parquet(f"{out}/dialer_vocabulary.parquet")
    return out
