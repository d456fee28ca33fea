"""Builders of small landed exports for tests, and result comparison."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from callscope.sources.tables import LandedExports, normalize_call_records, normalize_export_files

FILES_SCHEMA = "file_id bigint, path string, modified_at timestamp_ntz, size_bytes bigint, encoding string, header array<string>"
LINES_SCHEMA = "file_id bigint, line_no bigint, fields array<string>"

STD_HEADER = ["Número", "Mailing", "Operador", "Texto de Integração", "Finalizado", "Status",
              "Classificação", "Subclassificação", "Data que ligou"]


def export_file(file_id, path, header=STD_HEADER, modified=dt.datetime(2026, 2, 10, 20, 0, 0),
                size=1000, encoding="utf-8"):
    return (file_id, path, modified, size, encoding, header)


def std_line(file_id, line_no, numero="(11) 90000-0001", operador="ana", disp="Venda",
             when="02/02/2026 08:00:00", status="Atendida", classif="Contato", mailing="lista_01"):
    return (file_id, line_no, [numero, mailing, operador, "lead 1", "Sim", status, classif, disp, when])


def landed(spark: SparkSession, files, lines, vocabulary: DataFrame) -> LandedExports:
    ef = normalize_export_files(spark.createDataFrame(files, FILES_SCHEMA))
    cr = normalize_call_records(spark.createDataFrame(lines, LINES_SCHEMA))
    return LandedExports(ef, cr, vocabulary)


def as_counter(rows) -> Counter:
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v

    return Counter(tuple(norm(v) for v in r) for r in rows)
