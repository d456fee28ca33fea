"""Removal of calls repeated by re-exports and repeated landing.

A call is identified by its raw (campaign, number, agent, call time,
disposition) text, null equal to null. For each identity the row from the
earliest-modified file is kept (then smallest file id, then line number).

Files are ranked by that order. A row's place in it is then one number, the
file's rank followed by the line number, so the first row of an identity is a
plain minimum: calls are combined in hash tables before the shuffle, without
sorting them, even if one call makes up a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.joins import join_small
from callscope.functions.ranking import global_row_number

IDENTITY = ("campanha", "numero", "operador", "data_ligacao", "subclassificacao")
DEDUP_COLUMNS = ("file_id", "line_no", "campanha", "numero", "operador", "data_ligacao",
                 "subclassificacao", "data_ligacao_data", "n_copias")

#: Bits of a place that hold the line number: 34 billion lines a file, and 268 million files.
LINE_BITS = 35


def ranked_files(manifest: DataFrame) -> DataFrame:
    """``file_id`` and ``_rank``, from the file modified first."""
    return global_row_number(manifest.select("file_id", "modified_at"), [F.col("modified_at"), F.col("file_id")], "_rank").select(
        "file_id", "_rank")


def placed(calls: DataFrame, files: DataFrame) -> DataFrame:
    place = F.shiftleft("_rank", LINE_BITS).bitwiseOR(F.col("line_no"))
    return join_small(calls, files, "file_id", "inner", salt=F.col("line_no")).withColumn("_place", place)


def rank_of(place: Column) -> Column:
    return F.shiftright(place, LINE_BITS)


def deduplicated_calls(calls: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per distinct call, from its earliest file, with its copy count."""
    files = ranked_files(manifest)
    kept = placed(calls, files).groupBy(*IDENTITY).agg(
        F.min("_place").alias("_kept"),
        F.min_by("data_ligacao_data", "_place").alias("data_ligacao_data"),
        F.count(F.lit(1)).alias("n_copias"),
    )
    line = F.col("_kept").bitwiseAND(F.lit(2**LINE_BITS - 1)).alias("line_no")
    return join_small(kept.withColumn("_rank", rank_of(F.col("_kept"))), files, "_rank", salt=line).select(
        "file_id", line, *DEDUP_COLUMNS[2:])


def duplicate_call_report(calls: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per loaded file: rows, repeated lines, copies of calls kept elsewhere, rows kept.

    Rows are first combined to one per identity and file. The first of these
    tells which file keeps the call, and how many of the file's own rows it
    stands for; all other rows of a file are copies of calls kept elsewhere.
    """
    files = ranked_files(manifest)
    in_file = placed(calls, files).groupBy(*IDENTITY, "_rank").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    kept = in_file.groupBy(*IDENTITY).agg(F.min("_first").alias("_kept"), F.min_by("_n", "_first").alias("_own"))
    per_file = kept.groupBy(rank_of(F.col("_kept")).alias("_rank")).agg(
        F.count(F.lit(1)).alias("n_mantidas"), F.sum("_own").alias("_own"))
    lines = calls.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("line_no").alias("_lines"))
    none = F.lit(0).cast("bigint")
    return lines.join(per_file.join(files, "_rank"), "file_id", "left").select(
        "file_id",
        "n_rows",
        (F.col("n_rows") - F.col("_lines")).alias("n_linhas_repetidas"),
        (F.col("n_rows") - F.coalesce("_own", none)).alias("n_copias_de_outros"),
        F.coalesce("n_mantidas", none).alias("n_mantidas"),
    )
