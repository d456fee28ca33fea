"""Binding of landed lines to canonical columns, and the enriched call table.

The plan for a load is:

1. ``file_layouts``: one row per discovered file with the header positions of
   each canonical column (per-file metadata, broadcast after a size check).
2. Lines join their file's layout on ``file_id``. Lines with more fields than
   header names are over-long and go to quarantine; the others are bound by
   picking, for each canonical column, the first non-null field among its
   positions. Null tokens become null. All of it is native array expressions.
3. The call time is parsed with the dialler's layout; a per-file aggregate
   (partial, map-side) tells which files have no line in that layout, and
   only those use the fallback layouts. This first reading binds the call time
   alone. The per-file flags join back, again a per-file table.
4. The second reading binds all columns and derives date, hour, shift, area
   code and disposition row-wise, so calls are complete when they are written.

No step groups call lines into one task: the only shuffles carry per-file
aggregates, and the joins are on per-file tables. Lines are read twice because
that is far cheaper than to store them once more or to move them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from callscope.functions.datetimes import clean_call_time, parse_fallback, parse_primary
from callscope.functions.expressions import area_code, null_if_token, shift_of
from callscope.functions.joins import join_small, spread
from callscope.functions.vocabulary import CANONICAL_COLUMNS, Vocabulary
from callscope.sources.manifest import export_manifest, file_layouts
from callscope.sources.tables import LandedExports

BOUND_COLUMNS = ("file_id", "line_no") + CANONICAL_COLUMNS

CALL_COLUMNS = BOUND_COLUMNS + (
    "data_ligacao_datetime",
    "data_ligacao_data",
    "hora_ligacao",
    "faixa_horaria",
    "ddd",
    "campanha",
    "ano_pasta",
    "mes_pasta",
    "arquivo_origem",
    "tabulacao",
)

CALLS_SCHEMA = StructType(
    [StructField(c, LongType()) for c in ("file_id", "line_no")]
    + [StructField(c, StringType()) for c in CANONICAL_COLUMNS]
    + [
        StructField("data_ligacao_datetime", TimestampNTZType()),
        StructField("data_ligacao_data", DateType()),
        StructField("hora_ligacao", IntegerType()),
    ]
    + [StructField(c, StringType()) for c in (
        "faixa_horaria", "ddd", "campanha", "ano_pasta", "mes_pasta", "arquivo_origem", "tabulacao")]
)

QUARANTINE_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("line_no", LongType()),
    StructField("n_fields", IntegerType()),
    StructField("n_header", IntegerType()),
    StructField("fields", ArrayType(StringType())),
])
QUARANTINE_COLUMNS = tuple(QUARANTINE_SCHEMA.names)

#: Lines of a load up to which calls are moved so that those of a date lie together.
CLUSTERED_LINES = 500_000

_LAYOUT_KEEP = ("file_id", "n_header", "campanha", "ano_pasta", "mes_pasta", "arquivo_origem") + tuple(
    f"pos_{c}" for c in CANONICAL_COLUMNS
)


def _bind(positions: str, tokens: tuple[str, ...]) -> Column:
    """First non-null (after null-token mapping) field among ``positions``."""
    values = F.transform(
        positions, lambda p: null_if_token(F.try_element_at(F.col("fields"), p), tokens)
    )
    return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(1))


def lines_with_layout(landed: LandedExports, vocab: Vocabulary, manifest: DataFrame | None = None) -> DataFrame:
    """Lines of discovered files, each with its file's layout and field count."""
    if manifest is None:
        manifest = export_manifest(landed.export_files, vocab, keep_layout=True)
    layouts = file_layouts(manifest, vocab).select(*_LAYOUT_KEEP)
    lines = spread(landed.call_records).withColumn("n_fields", F.size("fields").cast("int"))
    return join_small(lines, layouts, "file_id", "inner", salt=F.col("line_no"))


def bound_lines(with_layout: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Every line bound to the canonical columns; over-long ones are marked and keep their fields."""
    tokens = tuple(vocab.null_tokens)
    overlong = F.col("n_fields") > F.col("n_header")
    bound = with_layout.select(
        "file_id",
        "line_no",
        "n_fields",
        "n_header",
        F.when(overlong, F.col("fields")).alias("_raw_fields"),
        *[F.when(~overlong, _bind(f"pos_{c}", tokens)).alias(c) for c in CANONICAL_COLUMNS],
        (F.size("pos_data_ligacao") > 0).alias("_has_date"),
        (F.size("pos_numero") > 0).alias("_has_phone"),
        "campanha",
        "ano_pasta",
        "mes_pasta",
        "arquivo_origem",
        overlong.alias("_overlong"),
    )
    return (bound.withColumn("_time_text", clean_call_time(F.col("data_ligacao")))
            .withColumn("_primary", parse_primary(F.col("_time_text"))))


def bind_landed(landed: LandedExports, vocab: Vocabulary, manifest: DataFrame | None = None) -> DataFrame:
    """``bound_lines`` of landed tables."""
    return bound_lines(lines_with_layout(landed, vocab, manifest), vocab)


def quarantined(bound: DataFrame) -> DataFrame:
    """Over-long lines: more fields than header names. Repeats kept."""
    return bound.where("_overlong").withColumnRenamed("_raw_fields", "fields").select(*QUARANTINE_COLUMNS)


def loaded(bound: DataFrame) -> DataFrame:
    """The lines that load, with the nine canonical columns."""
    return bound.where("NOT _overlong").select(*BOUND_COLUMNS)


def calls_from_bound(bound: DataFrame) -> DataFrame:
    """The enriched call table: one row per line that is not over-long."""
    parsed = bound.where("NOT _overlong")
    return enrich(parsed, file_time_stats(parsed))


def calls_to_store(bound: DataFrame) -> DataFrame:
    """``calls_from_bound``, laid out for a write partitioned by call date."""
    parsed = bound.where("NOT _overlong")
    stats = file_time_stats(parsed).checkpoint()
    return laid_out(enrich(parsed, stats), stats)


def file_time_stats(parsed: DataFrame) -> DataFrame:
    """Per file: does any loaded line parse in the primary layout, and how many lines load?

    A partial (map-side) aggregation to one row per file.
    """
    return parsed.groupBy("file_id").agg(
        F.bool_or(F.col("_primary").isNotNull()).alias("_any_primary"), F.count(F.lit(1)).alias("_n_loaded"))


def enrich(parsed: DataFrame, stats: DataFrame) -> DataFrame:
    """Apply the per-file layout decision and derive date, hour, shift, ddd.

    Fallback layouts are only evaluated for lines of files that need them.
    """
    use_fallback = F.col("_has_date") & ~F.coalesce(F.col("_any_primary"), F.lit(False))
    ts = F.when(use_fallback, parse_fallback(F.col("_time_text"))).otherwise(F.col("_primary"))
    df = join_small(parsed, stats.select("file_id", "_any_primary"), "file_id", "left", salt=F.col("line_no"))
    df = (
        _timed(df, ts, F.col("_has_date"))
        .withColumn("ddd", F.when(F.col("_has_phone"), area_code(F.col("numero"))))
        .withColumn("tabulacao", F.coalesce(F.col("subclassificacao"), F.lit("")))
    )
    return df.select(*CALL_COLUMNS)


def _timed(df: DataFrame, ts: Column, has_date: Column) -> DataFrame:
    return (
        df.withColumn("data_ligacao_datetime", ts)
        .withColumn("data_ligacao_data", F.to_date("data_ligacao_datetime"))
        .withColumn("hora_ligacao", F.hour("data_ligacao_datetime").cast("int"))
        .withColumn("faixa_horaria", shift_of(F.col("hora_ligacao"), has_date))
    )


def in_primary_layout(calls: DataFrame) -> DataFrame:
    """Calls of files in which a line in the primary layout has turned up after they were read in another one."""
    return _timed(calls, parse_primary(clean_call_time(F.col("data_ligacao"))), F.lit(True)).select(*CALL_COLUMNS)


def lines_of(calls: DataFrame, overlong: DataFrame) -> DataFrame:
    """The lines behind stored calls and quarantined lines, with what ``file_triage`` needs of them."""
    text = clean_call_time(F.col("data_ligacao"))
    loaded = calls.select("file_id", F.lit(False).alias("_overlong"), text.alias("_time_text"))
    others = overlong.select("file_id", F.lit(True).alias("_overlong"), F.lit(None).cast("string").alias("_time_text"))
    return loaded.unionByName(others).withColumn("_primary", parse_primary(F.col("_time_text")))


def file_triage(landed: LandedExports, vocab: Vocabulary, bound: DataFrame | None = None) -> DataFrame:
    """Per discovered file: status and how many lines load, fail or are quarantined.

    One pass over the ``bound`` lines, if these are stored already: a single
    per-file aggregation carries every count, including both possible undated counts, and the file's
    layout decision picks one afterwards.
    """
    manifest = export_manifest(landed.export_files, vocab, keep_layout=True)
    bound = bind_landed(landed, vocab, manifest) if bound is None else bound
    over = F.col("_overlong")
    per_file = bound.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(over).alias("n_overlong"),
        F.bool_or(~over & F.col("_primary").isNotNull()).alias("_any_primary"),
        F.count_if(~over & F.col("_primary").isNull()).alias("_n_primary_null"),
        F.count_if(~over & parse_fallback(F.col("_time_text")).isNull()).alias("_n_fallback_null"),
    )
    layouts = file_layouts(manifest, vocab).select(
        "file_id", "path", "encoding", "header", (F.size("pos_data_ligacao") > 0).alias("_has_date"))
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    n_overlong = F.coalesce(F.col("n_overlong"), F.lit(0)).cast("bigint")
    n_loaded = n_lines - n_overlong
    any_primary = F.coalesce(F.col("_any_primary"), F.lit(False))
    fallback = F.col("_has_date") & (n_loaded > 0) & ~any_primary
    n_undated = F.when(~F.col("_has_date"), n_loaded).when(
        fallback, F.coalesce(F.col("_n_fallback_null"), F.lit(0))).otherwise(
        F.coalesce(F.col("_n_primary_null"), F.lit(0)))
    status = (
        F.when(F.col("header").isNull(), F.lit("empty"))
        .when(n_lines == 0, F.lit("header_only"))
        .otherwise(F.lit("ok"))
    )
    return (
        layouts.join(per_file, "file_id", "left")
        .select(
            "file_id",
            "path",
            "encoding",
            status.alias("status"),
            n_lines.alias("n_lines"),
            n_overlong.alias("n_overlong"),
            n_loaded.alias("n_loaded"),
            n_undated.cast("bigint").alias("n_undated"),
            fallback.alias("fallback_format"),
        )
    )


def clustered_by_date(calls: DataFrame) -> DataFrame:
    """Lay the call table out for a write partitioned by call date.

    A rebalance by date sends each date to one task, so each date folder gets
    a few large files instead of one small file per task; adaptive execution
    splits a date holding a large share of the calls across several tasks and
    merges small dates. Being a hash exchange, it needs no sampling pass over
    the (expensive) binding plan, unlike a range partitioning.
    """
    return calls.hint("rebalance", "data_ligacao_data")


def laid_out(calls: DataFrame, stats: DataFrame) -> DataFrame:
    """``clustered_by_date`` for a load of few lines.

    Each task of a larger load has enough calls of a date for a file of its
    own, and whole calls take several times as much room in a shuffle as in
    the stored table.
    """
    lines = stats.agg(F.sum("_n_loaded")).first()[0] or 0
    return clustered_by_date(calls) if lines <= CLUSTERED_LINES else calls


def latest_files(manifest: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently modified discovered files; ties to the smaller path.

    Planned as a distributed top-k over file metadata only.
    """
    return manifest.orderBy(F.col("modified_at").desc(), F.col("path").asc()).limit(n)
