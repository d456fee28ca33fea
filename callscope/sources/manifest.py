"""Discovery of export files and their header layouts.

``export_manifest`` keeps the files that sit under one of the four campaign
folders and derives campaign, year, month and file name from the path.
``header_mapping`` maps every header name of every file to its canonical
column, and ``file_layouts`` turns that into one row per file holding, for
each canonical column, the header positions that feed it. Everything here is
per-file metadata: it grows with the number of files, never with lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.expressions import strip_ws
from callscope.functions.vocabulary import CANONICAL_COLUMNS, Vocabulary

MANIFEST_COLUMNS = (
    "file_id", "path", "campanha", "ano_pasta", "mes_pasta", "arquivo_origem",
    "modified_at", "size_bytes",
)


def _clean_header_name(raw: Column) -> Column:
    """Drop one leading byte-order mark, then strip Unicode white space."""
    return strip_ws(F.regexp_replace(raw, "^\ufeff", ""))


def export_manifest(export_files: DataFrame, vocab: Vocabulary, keep_layout: bool = False) -> DataFrame:
    """Files under a campaign folder whose name ends in ``.csv``.

    The first path segment must equal a campaign folder term exactly (code
    points, no Unicode normalisation). Year: last segment of exactly four
    ASCII digits. Month: last segment whose lower case is a month name,
    spelling kept. Empty and header-only files are listed like any other.
    """
    segs = F.split(F.col("path"), "/")
    months = list(vocab.month_folders)
    is_month = (lambda s: F.lower(s).isin(months)) if months else (lambda s: F.lit(False))
    df = (
        export_files
        .withColumn("_segs", segs)
        .withColumn("campanha", vocab.campaign_map()[F.element_at("_segs", 1)])
        .withColumn("arquivo_origem", F.element_at("_segs", -1))
        .where(F.col("campanha").isNotNull() & F.col("arquivo_origem").endswith(".csv"))
        .withColumn("ano_pasta", F.try_element_at(
            F.filter("_segs", lambda s: s.rlike("^[0-9]{4}$")), F.lit(-1)))
        .withColumn("mes_pasta", F.try_element_at(F.filter("_segs", is_month), F.lit(-1)))
    )
    cols = list(MANIFEST_COLUMNS)
    if keep_layout:
        cols += ["encoding", "header"]
    return df.select(*cols)


def header_mapping(manifest: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per discovered file and header position, with its canonical column.

    ``collides`` marks positions whose canonical column is also fed by another
    position of the same file (e.g. both ``Número`` and ``Numero``).
    """
    exploded = (
        manifest.where(F.col("header").isNotNull())
        .select("file_id", F.posexplode("header").alias("pos0", "raw_name"))
        .select(
            "file_id",
            (F.col("pos0") + 1).cast("int").alias("position"),
            "raw_name",
            _clean_header_name(F.col("raw_name")).alias("clean_name"),
        )
        .withColumn("canonical", vocab.alias_map()[F.col("clean_name")])
    )
    # Headers have a handful of names, so this window only groups a few rows.
    w = Window.partitionBy("file_id", "canonical")
    return exploded.withColumn(
        "collides",
        F.col("canonical").isNotNull() & (F.count(F.lit(1)).over(w) > 1),
    ).select("file_id", "position", "raw_name", "clean_name", "canonical", "collides")


def file_layouts(manifest: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per discovered file: manifest columns plus binding positions.

    ``pos_<column>`` is the ascending list of 1-based header positions that map
    to ``<column>``; ``n_header`` is the number of header names (0 without a
    header). Computed row-wise from the header array, without any shuffle.
    """
    alias_map = vocab.alias_map()
    n_header = F.coalesce(F.size("header"), F.lit(0))
    positions = F.when(n_header > 0, F.sequence(F.lit(1), n_header)).otherwise(
        F.array().cast("array<int>"))
    df = manifest.withColumn("n_header", n_header.cast("int")).withColumn("_positions", positions)
    def maps_to(c: str):
        def pred(i: Column) -> Column:
            name = _clean_header_name(F.element_at(F.col("header"), i))
            return F.coalesce(alias_map[name] == F.lit(c), F.lit(False))
        return pred

    for c in CANONICAL_COLUMNS:
        df = df.withColumn(f"pos_{c}", F.filter("_positions", maps_to(c)))
    return df.drop("_positions")
