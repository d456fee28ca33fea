"""One complete record for each call, out of all its exported versions.

Re-exports often lack columns or bring corrections. Calls of one campaign to one
phone number at one instant are versions of the same call, whatever their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.expressions import phone_key, shift_of
from callscope.functions.joins import join_small
from callscope.functions.vocabulary import Vocabulary
from callscope.operators.dedup import LINE_BITS, placed, rank_of, ranked_files
from callscope.operators.labels import unclassified_flag

#: What the versions of one call share; ``_alone`` keeps apart those that match no other.
CALL = ("campanha", "telefone", "data_ligacao_datetime", "_alone")

#: Columns whose newest known value a consolidated call takes.
MERGED = ("operador", "mailing", "texto_integracao", "finalizado", "status", "classificacao", "subclassificacao")


def consolidated_calls(calls: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per call, with each column's newest value that is not null.

    The newest version is the one whose file was modified last (then the largest
    ``file_id`` and ``line_no``); it names the row. A call without a phone number
    or call time matches no other. A line that landed twice is one version.
    ``corrigida`` tells whether versions disagree on the disposition.
    """
    files = ranked_files(manifest)
    phone = phone_key(F.col("numero"))
    keyed = placed(calls, files).withColumn("telefone", F.when(phone != "", phone)).withColumn(
        "_alone", F.when(F.col("telefone").isNull() | F.col("data_ligacao_datetime").isNull(), F.col("_place")))
    # Lines that landed several times are few. Each brings one more row, which takes its copies off the count of versions.
    repeated = keyed.groupBy("file_id", "line_no").agg((1 - F.count(F.lit(1))).alias("_n")).where("_n < 0").checkpoint()
    surplus = join_small(keyed.select("file_id", "line_no", *CALL), repeated, ["file_id", "line_no"], salt=F.col("line_no")).dropDuplicates(
        ["file_id", "line_no"])
    versions = keyed.select(*CALL, "_place", *MERGED, F.lit(1).cast("bigint").alias("_n")).unionByName(
        surplus.select(*CALL, "_n"), allowMissingColumns=True)
    merged = versions.groupBy(*CALL).agg(
        F.max("_place").alias("_newest"),
        *(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_place"))).alias(c) for c in MERGED),
        F.sum("_n").alias("n_versoes"),
        F.coalesce(F.min("subclassificacao") != F.max("subclassificacao"), F.lit(False)).alias("corrigida"),
    )
    line = F.col("_newest").bitwiseAND(F.lit(2**LINE_BITS - 1)).alias("line_no")
    return join_small(merged.withColumn("_rank", rank_of(F.col("_newest"))), files, "_rank", salt=line).select(
        "file_id", line, "campanha", "telefone", "data_ligacao_datetime", *MERGED, "n_versoes", "corrigida")


def agent_shift_handover(consolidated: DataFrame, vocab: Vocabulary) -> DataFrame:
    """The calls that each agent left unclassified at the end of a shift, to hand them over.

    ``n_pendentes`` counts the calls of the same agent, day and shift. Calls
    without an agent or a call time are in no shift.
    """
    when = F.col("data_ligacao_datetime")
    shift = ["operador", "data_ligacao_data", "faixa_horaria"]
    pending = (
        consolidated.where(F.col("operador").isNotNull() & when.isNotNull())
        .withColumn("_disposition", F.coalesce("subclassificacao", F.lit("")))
        .where(unclassified_flag(vocab, "_disposition"))
        .withColumn("data_ligacao_data", F.to_date(when))
        .withColumn("faixa_horaria", shift_of(F.hour(when)))
    )
    sizes = pending.groupBy(*shift).agg(F.count(F.lit(1)).alias("n_pendentes"))
    return join_small(pending, sizes, shift, salt=F.col("line_no")).select(
        *shift, "file_id", "line_no", "campanha", "telefone", "data_ligacao_datetime", "n_pendentes")
