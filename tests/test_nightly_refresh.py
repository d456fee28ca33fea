"""The nightly refresh against a full rebuild, over several nights."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from callscope import jobs
from callscope.functions.expressions import pct1
from callscope.functions.vocabulary import read_vocabulary
from callscope.operators.labels import dated, with_labels
from callscope.sources import binding as B
from callscope.sources.csv_landing import landed_files, landed_lines
from callscope.sources.tables import LandedExports, normalize_call_records, normalize_export_files

from helpers import as_counter


def _rebuilt(spark, folder):
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("export_files", "call_records", "dialer_vocabulary", "raw_exports")}
    raw = tables["raw_exports"].withColumnRenamed("raw_id", "file_id")
    vocab = read_vocabulary(tables["dialer_vocabulary"])
    landed = LandedExports(normalize_export_files(tables["export_files"]).unionByName(landed_files(raw)),
                           normalize_call_records(tables["call_records"]).unionByName(landed_lines(raw)), None)
    calls = with_labels(dated(B.calls_from_bound(B.bind_landed(landed, vocab))), vocab)
    new = F.broadcast(raw.select("file_id", F.lit(1).alias("new")))
    return calls.join(new, "file_id", "left").groupBy("campanha", "data_ligacao_data").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count("new").alias("n_novas"), F.sum("y").alias("n_positivas"),
        F.count_if("follow_up").alias("n_follow_up"), F.count_if("nao_classificada").alias("n_nao_classificadas"),
        pct1(F.sum("y"), F.count(F.lit(1))).alias("taxa_positiva"))


def test_equals_a_full_rebuild_night_after_night(spark, data_dir, scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    for t in ("export_files", "call_records", "dialer_vocabulary"):
        shutil.copyfile(f"{data_dir}/odd/{t}.parquet", f"{folder}/{t}.parquet")
    raw = spark.read.parquet(f"{data_dir}/odd/raw_exports.parquet")

    # The first night brings every other raw file, the second one the rest.
    raw.where("raw_id % 2 = 0").write.parquet(f"{folder}/raw_exports.parquet")
    first = as_counter(jobs.nightly_refresh(spark, folder).collect())
    assert first == as_counter(_rebuilt(spark, folder).collect())
    raw.where("raw_id % 2 = 1").write.mode("append").parquet(f"{folder}/raw_exports.parquet")
    second = as_counter(jobs.nightly_refresh(spark, folder).collect())
    assert second == as_counter(_rebuilt(spark, folder).collect()) != first
    assert as_counter(jobs.nightly_refresh(spark, folder).collect()) == second
