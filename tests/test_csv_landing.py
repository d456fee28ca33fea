"""Raw CSV landing: an exact round trip of landed tables through CSV files,
plus small odd files built by the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from callscope import jobs
from callscope.sources.csv_landing import csv_call_records, csv_export_files, csv_records, land_csv_exports

from helpers import as_counter


def _quote(field: str, alone: bool) -> str:
    if any(c in field for c in ';"\r\n') or (alone and field == ""):
        return '"' + field.replace('"', '""') + '"'
    return field


def _write_csv(root: str, path: str, encoding: str | None, header, lines) -> None:
    full = os.path.join(root, *path.split("/"))
    os.makedirs(os.path.dirname(full), exist_ok=True)
    if header is None:
        open(full, "wb").close()
        return
    rows = [header] + [fields for _, fields in sorted(lines)]
    text = "".join(";".join(_quote(f, len(r) == 1) for f in r) + "\n" for r in rows)
    codec = {"utf-8": "utf-8", "utf-8-sig": "utf-8", "latin-1": "latin-1"}[encoding]
    with open(full, "wb") as fh:
        fh.write(text.encode(codec))


def test_round_trip_of_landed_tables(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    ef = spark.read.parquet(f"{base}/export_files.parquet").collect()
    cr = spark.read.parquet(f"{base}/call_records.parquet").collect()
    by_file: dict[int, list] = {}
    for r in cr:
        by_file.setdefault(r["file_id"], {})[r["line_no"]] = list(r["fields"])
    root = os.path.join(scratch, "exports")
    for f in ef:
        lines = list(by_file.get(f["file_id"], {}).items())
        _write_csv(root, f["path"], f["encoding"], f["header"], lines)

    files = {r["path"]: r for r in csv_export_files(spark, root).collect()}
    want = {f["path"]: f for f in ef if f["size_bytes"] > 0}
    assert set(files) == set(want)
    for p, f in want.items():
        assert files[p]["header"] == list(f["header"]), p
        assert files[p]["encoding"] == f["encoding"], p

    id_of = {p: r["file_id"] for p, r in files.items()}
    back = csv_call_records(spark, root).collect()
    expected = []
    for f in ef:
        for line_no, fields in sorted(by_file.get(f["file_id"], {}).items()):
            if f["size_bytes"] > 0:
                expected.append((id_of[f["path"]], line_no, fields))
    # Repeated landings of one line are written once, so compare distinct lines.
    assert set(as_counter((r["file_id"], r["line_no"], r["fields"]) for r in back)) == set(as_counter(expected))


def test_odd_csv_files(spark, vocabulary, scratch):
    root = os.path.join(scratch, "odd")
    folder = os.path.join(root, "Ocorrências URA", "Fevereiro")
    os.makedirs(folder)
    # Made-up rows for the test: a quoted ';', a doubled quote, a quoted line
    # break, a blank line, a short row and a Latin-1 file.
    with open(os.path.join(folder, "a+b 1.csv"), "wb") as fh:
        fh.write('Número;Operador;Subclassificação\r\n"11;9";"ana ""x""";"Venda\nok"\r\n\r\n21\r\n'.encode("utf-8"))
    with open(os.path.join(folder, "x[1].csv"), "wb") as fh:
        fh.write("﻿Número;Operador\n31;béa\n".encode("utf-8"))
    with open(os.path.join(folder, "latin.csv"), "wb") as fh:
        fh.write("Número;Operador\n41;zé\n".encode("latin-1"))
    files = {r["path"].split("/")[-1]: r for r in csv_export_files(spark, root).collect()}
    assert files["a+b 1.csv"]["path"] == "Ocorrências URA/Fevereiro/a+b 1.csv"
    assert files["x[1].csv"]["encoding"] == "utf-8-sig" and files["x[1].csv"]["header"][0] == "﻿Número"
    assert files["latin.csv"]["encoding"] == "latin-1"
    recs = csv_call_records(spark, root).join(
        csv_export_files(spark, root).select("file_id", F.element_at(F.split("path", "/"), -1).alias("name")), "file_id")
    got = sorted((r["name"], r["line_no"], tuple(r["fields"])) for r in recs.collect())
    assert got == [
        ("a+b 1.csv", 1, ("11;9", 'ana "x"', "Venda\nok")),
        ("a+b 1.csv", 2, ("21",)),
        ("latin.csv", 1, ("41", "zé")),
        ("x[1].csv", 1, ("31", "béa")),
    ]
    out = land_csv_exports(spark, root, os.path.join(scratch, "landing"), vocabulary)
    assert spark.read.parquet(f"{out}/call_records.parquet").count() == 4


def test_a_quote_inside_a_plain_field_is_text(spark, scratch):
    root = os.path.join(scratch, "quotes")
    os.makedirs(root)
    # Made-up notes for the test; two of them hold a single quote.
    notes = ['tv 42" nova', "ok", "", 'tv 50" velha', "fim"]
    with open(os.path.join(root, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("Operador;Texto\n" + "".join(f"ana;{note}\n" for note in notes))
    rows = csv_call_records(spark, root).orderBy("line_no").collect()
    assert [list(r["fields"]) for r in rows] == [["ana", note] for note in notes]


def _parsed(content: bytes) -> list[tuple]:
    """The records of a file, read character by character."""
    encoding, text = None, ""
    if content.startswith(b"\xef\xbb\xbf"):
        encoding, text = "utf-8-sig", content[3:].decode()
    elif content:
        try:
            encoding, text = "utf-8", content.decode()
        except UnicodeDecodeError:
            encoding, text = "latin-1", content.decode("latin-1")
    records, record, i = [], [], 0
    while i < len(text):
        field = ""
        if text[i] == '"':
            i += 1
            while text[i] != '"' or text[i + 1:i + 2] == '"':
                field += text[i]
                i += 2 if text[i] == '"' else 1
            i += 1
            plain = False
        else:
            while i < len(text) and text[i] not in ";\n" and text[i:i + 2] != "\r\n":
                field += text[i]
                i += 1
            plain = not field
        record.append(field)
        if text[i:i + 1] == ";":
            i += 1
            if i < len(text):
                continue
            record.append("")
        i += 2 if text[i:i + 2] == "\r\n" else 1
        if len(record) > 1 or not plain:
            records.append(record)
        record = []
    if records and encoding == "utf-8-sig":
        records[0][0] = "\ufeff" + records[0][0]
    return [(n, tuple(fields), encoding, len(content)) for n, fields in enumerate(records)] or [(0, None, encoding, len(content))]


def test_raw_exports_equal_a_plain_parser(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = {}
    for r in jobs.csv_landing(spark, folder).collect():
        found.setdefault(r["raw_id"], []).append((r["line_no"], r["fields"] and tuple(r["fields"]), r["encoding"], r["size_bytes"]))
    raw = {r["raw_id"]: _parsed(bytes(r["content"])) for r in spark.read.parquet(f"{folder}/raw_exports.parquet").collect()}
    assert {k: sorted(v) for k, v in found.items()} == raw


def test_made_up_files_equal_a_plain_parser(spark):
    """Made-up contents: quoted headers after a mark, carriage returns in fields, empty fields and lines, no last line end."""
    contents = [b"", b"\n\r\n", b'\xef\xbb\xbf"Protocolo";"N"\r\n"a;""b""";"x\r\ny"\r\n\r\n;;\r\n""', b"a;b\n1\\;2\"\"3", b"a;\n;b;",
                b"a\rb;c\n \n\t;\xe9\n", b'tv 42" x;"\n";z\n', b"\xef\xbb\xbf", ("long;" * 20_000 + "\n").encode() * 3]
    files = spark.createDataFrame([*enumerate(map(bytearray, contents))], "id long, content binary")
    found = {}
    for r in csv_records(files, "id").collect():
        found.setdefault(r["id"], []).append((r["line_no"], r["fields"] and tuple(r["fields"]), r["encoding"], r["size_bytes"]))
    assert {k: sorted(v) for k, v in found.items()} == {i: _parsed(c) for i, c in enumerate(contents)}
