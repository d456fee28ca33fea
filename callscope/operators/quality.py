"""Data-quality audits of the call table and the export files.

These expose what the reports silently absorb: disposition spelling variants,
area codes that are really country codes or trunk zeros, calls filed under
the wrong month folder, late files, and numbers dialled over and over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.expressions import pct1, phone_key, ratio_pct, strip_ws
from callscope.functions.joins import join_small
from callscope.functions.vocabulary import Vocabulary
from callscope.operators.labels import follow_up_flag, is_valid, positive_flag, unclassified_flag


def disposition_vocabulary_audit(labelled: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Every raw disposition with its volume and how the label rules read it.

    The flags are functions of the text alone, so they are computed once per
    distinct text after the aggregation, not per call.
    """
    per_text = labelled.groupBy("tabulacao").agg(F.count(F.lit(1)).alias("n_calls"))
    t = strip_ws(F.col("tabulacao"))
    out = per_text.select(
        "tabulacao",
        F.upper(t).alias("normalizada"),
        "n_calls",
        is_valid(t).alias("valida"),
        positive_flag(vocab).alias("positiva"),
        unclassified_flag(vocab).alias("nao_classificada"),
        follow_up_flag(vocab).alias("follow_up"),
    )
    w = Window.partitionBy("normalizada")
    return out.withColumn("n_variantes", F.count(F.lit(1)).over(w).cast("int"))


def area_code_quality(labelled: DataFrame) -> DataFrame:
    """Calls per extracted area code, its share, and whether it is a real code.

    Area codes have at most 102 values (two digits, '' or null), so the share's
    total is a window over that small table.
    """
    per_ddd = labelled.groupBy("ddd").agg(F.count(F.lit(1)).alias("n_calls"))
    total = F.sum("n_calls").over(Window.partitionBy())
    return per_ddd.select(
        "ddd",
        "n_calls",
        ratio_pct(F.col("n_calls"), total).alias("share"),
        F.coalesce(F.col("ddd").rlike("^[1-9]{2}$"), F.lit(False)).alias("valido"),
    )


def folder_date_mismatch(labelled: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per file with a month folder: calls dated outside the folder's month/year."""
    month_no = vocab.month_number_map()[F.lower(F.col("mes_pasta"))].cast("int")
    d = F.col("data_ligacao_data")
    outside = (F.month(d) != month_no) | (
        F.col("ano_pasta").isNotNull() & (F.year(d) != F.col("ano_pasta").cast("int"))
    )
    return (
        labelled.where(F.col("mes_pasta").isNotNull())
        .groupBy("file_id", "mes_pasta", "ano_pasta")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.count_if(F.coalesce(outside, F.lit(True))).alias("n_fora"),
            F.min(d).alias("first_date"),
            F.max(d).alias("last_date"),
        )
    )


def export_arrival_lag(calls: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file: call-date span and how many days after its last call it landed."""
    per_file = (
        calls.where(F.col("data_ligacao_data").isNotNull())
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.min("data_ligacao_data").alias("first_call_date"),
            F.max("data_ligacao_data").alias("last_call_date"),
        )
    )
    files = manifest.select("file_id", "path", "modified_at")
    joined = join_small(per_file, files, "file_id", "inner")
    return joined.select(
        "file_id", "path", "n_calls", "first_call_date", "last_call_date", "modified_at",
        F.datediff(F.to_date("modified_at"), F.col("last_call_date")).cast("int").alias("lag_days"),
        F.datediff("last_call_date", "first_call_date").cast("int").alias("span_days"),
    )


def with_phone(labelled: DataFrame) -> DataFrame:
    """Add ``telefone``, the comparable phone number, and leave out calls without one."""
    return labelled.where(F.col("numero").rlike("[0-9]")).withColumn("telefone", phone_key(F.col("numero")))


def repeat_dialed_numbers(labelled: DataFrame) -> DataFrame:
    """Numbers dialled at least twice: attempts, days, first/last call, outcomes.

    Calls are first counted by number, day and campaign, in hash tables; only
    these counts are gathered into each number's list of campaigns.
    """
    counted = (
        with_phone(labelled)
        .groupBy("telefone", "data_ligacao_data", "campanha")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("data_ligacao_datetime").alias("_first"),
            F.max("data_ligacao_datetime").alias("_last"),
            F.sum("y").alias("_pos"),
        )
    )
    return (
        counted.groupBy("telefone")
        .agg(
            F.sum("_n").alias("n_calls"),
            F.size(F.collect_set("data_ligacao_data")).cast("bigint").alias("n_dias"),
            F.min("_first").alias("primeira"),
            F.max("_last").alias("ultima"),
            F.sum("_pos").cast("bigint").alias("n_positivas"),
            F.array_sort(F.collect_set("campanha")).alias("campanhas"),
        )
        .where(F.col("n_calls") >= 2)
    )


def attempts_to_first_positive(labelled: DataFrame) -> DataFrame:
    """Per number: calls, first positive call, and attempts it took to get there.

    Calls are first combined to one row per (number, call time) with their
    count and positive count, a partial aggregation that also folds repeated
    landings; it is stored, so the calls are read once. The first positive time per number is then joined back on the
    number; that side has one row per number, so adaptive execution can split
    a hot number's partition. Calls at the first positive instant are not
    counted as earlier.
    """
    per_instant = (
        with_phone(labelled)
        .groupBy("telefone", "data_ligacao_datetime")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("y").alias("_pos"), F.count("y").alias("_ny"))
        .checkpoint()
    )
    first = per_instant.groupBy("telefone").agg(
        F.sum("_n").cast("bigint").alias("n_calls"),
        F.min(F.when(F.col("_pos") > 0, F.col("data_ligacao_datetime"))).alias("primeira_positiva"),
        F.sum("_ny").alias("_n_labelled"),
    ).where(F.col("_n_labelled") > 0)
    earlier = (
        per_instant.join(first.select("telefone", "primeira_positiva")
                         .where(F.col("primeira_positiva").isNotNull()), "telefone")
        .where(F.col("data_ligacao_datetime") < F.col("primeira_positiva"))
        .groupBy("telefone")
        .agg(F.sum("_n").alias("_before"))
    )
    return (
        first.join(earlier, "telefone", "left")
        .select(
            "telefone",
            "n_calls",
            "primeira_positiva",
            F.when(F.col("primeira_positiva").isNotNull(),
                   F.coalesce(F.col("_before"), F.lit(0)) + 1).cast("bigint").alias("tentativas"),
        )
    )


def mailing_exhaustion(labelled: DataFrame) -> DataFrame:
    """Per campaign and mailing list: how hard its numbers are being redialled.

    Calls, distinct numbers, the most attempts on one number, and the first and
    last call date. Two aggregation levels (per number, then per list), both
    partial, so a hot number or list is combined before each shuffle.
    """
    per_number = (
        with_phone(labelled.where(F.col("mailing").isNotNull()))
        .groupBy("campanha", "mailing", "telefone")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("data_ligacao_data").alias("_first"),
            F.max("data_ligacao_data").alias("_last"),
        )
    )
    return per_number.groupBy("campanha", "mailing").agg(
        F.sum("_n").cast("bigint").alias("n_calls"),
        F.count(F.lit(1)).alias("n_telefones"),
        F.max("_n").cast("bigint").alias("max_tentativas"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )


def redial_yield(labelled: DataFrame) -> DataFrame:
    """How often the first, second, third and later dial of a number succeeds.

    Calls to a number at the same instant are one attempt. They are combined
    before attempts are numbered, so only one number's distinct attempts are
    ever sorted together.
    """
    attempts = (
        with_phone(labelled.where(F.col("y").isNotNull() & F.col("data_ligacao_datetime").isNotNull()))
        .groupBy("telefone", "data_ligacao_datetime")
        .agg(F.max("y").alias("_positive"))
    )
    in_time = Window.partitionBy("telefone").orderBy("data_ligacao_datetime")
    placed = attempts.select(
        F.row_number().over(in_time).cast("bigint").alias("tentativa"),
        "_positive",
        F.sum("_positive").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("_so_far"),
    )
    positive = F.sum("_positive").cast("bigint")
    return placed.groupBy("tentativa").agg(
        F.count(F.lit(1)).alias("n_tentativas"),
        positive.alias("n_positivas"),
        F.count_if((F.col("_positive") == 1) & (F.col("_so_far") == 1)).alias("n_primeiras_positivas"),
        pct1(positive, F.count(F.lit(1))).alias("taxa_positiva"),
    )


def mailing_overlap(labelled: DataFrame) -> DataFrame:
    """How many phone numbers each two mailing lists share.

    Numbers that are on the same lists are counted together before lists are
    paired, so pairs are made once for each combination of lists, not once for
    each number.
    """
    lista = F.upper(strip_ws(F.col("mailing")))
    on_lists = with_phone(labelled).select("telefone", lista.alias("lista")).where("lista != ''").distinct().checkpoint()
    sizes = on_lists.groupBy("lista").agg(F.count(F.lit(1)).alias("n"))
    alike = on_lists.groupBy("telefone").agg(F.sort_array(F.collect_set("lista")).alias("listas")).where(
        F.size("listas") > 1).groupBy("listas").agg(F.count(F.lit(1)).alias("n"))
    first = alike.select("listas", "n", F.posexplode("listas").alias("at", "lista_a"))
    pairs = first.select("lista_a", "n", F.explode(F.slice("listas", F.col("at") + 2, F.size("listas"))).alias("lista_b"))
    shared = pairs.groupBy("lista_a", "lista_b").agg(F.sum("n").alias("n_comuns"))
    for side in "ab":
        shared = join_small(shared, sizes.toDF(f"lista_{side}", f"n_{side}"), f"lista_{side}")
    return shared.select("lista_a", "lista_b", "n_comuns", "n_a", "n_b")


def callback_queue(labelled: DataFrame, campaigns: tuple[str, ...], best_hours: DataFrame) -> DataFrame:
    """Phone numbers whose latest call ended in a positive follow-up, with the best hour to call back.

    ``best_hours`` has one row per campaign. Several calls can share the latest
    instant; then the first campaign with a follow-up there counts. Time,
    follow-up and campaign are packed into one number, whose maximum needs no
    sorting of calls.
    """
    names = sorted(campaigns)
    place = F.array_position(F.array(*map(F.lit, names)), F.col("campanha"))
    second = F.unix_date("data_ligacao_data") * F.lit(86_400).cast("long") + sum(
        unit(F.col("data_ligacao_datetime")) * size for unit, size in ((F.hour, 3600), (F.minute, 60), (F.second, 1)))
    base = len(names) + 1
    packed = second * base + F.when(F.col("follow_up"), base - place).otherwise(0)
    last_day = labelled.agg(F.max("data_ligacao_data")).scalar()
    queue = (
        with_phone(labelled).groupBy("telefone")
        .agg(F.count(F.lit(1)).alias("n_calls"), F.max("data_ligacao_datetime").alias("ultima"),
             F.pmod(F.max(packed), F.lit(base)).alias("_follow_up"))
        .where("_follow_up > 0")
        .withColumn("campanha", F.element_at(F.array(*map(F.lit, names)), (base - F.col("_follow_up")).cast("int")))
    )
    hours = best_hours.select("campanha", F.col("hora_ligacao").alias("melhor_hora"))
    return queue.join(F.broadcast(hours), "campanha", "left").select(
        "telefone", "ultima", "campanha", "n_calls", F.datediff(last_day, F.to_date("ultima")).alias("dias_espera"), "melhor_hora")
