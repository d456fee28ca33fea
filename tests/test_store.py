"""The table store: input fingerprints and committed, reusable versions."""

from __future__ import annotations

import os

from callscope.sources.store import TableStore, input_fingerprint


def _write(path: str, text: str) -> None:
    with open(path, "w") as fh:
        fh.write(text)


def test_fingerprint_is_stable_and_follows_changes(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.txt"), "one")
    _write(os.path.join(folder, "b.txt"), "two")
    first = input_fingerprint(spark, [folder])
    assert input_fingerprint(spark, [folder]) == first
    _write(os.path.join(folder, "c.txt"), "three")
    assert input_fingerprint(spark, [folder]) != first


def test_materialize_reuses_and_rebuilds_on_request(spark, scratch):
    ts = TableStore(spark, root=os.path.join(scratch, "store"))
    df = spark.range(10).withColumnRenamed("id", "x")
    a = ts.materialize(df, "t", "fp1")
    b = ts.materialize(df, "t", "fp1")
    assert a.inputFiles() == b.inputFiles()
    c = ts.materialize(df, "t", "fp1", refresh=True)
    assert set(c.inputFiles()).isdisjoint(a.inputFiles())
    assert sorted(r.x for r in c.collect()) == list(range(10))
    assert ts.lookup("t", "other") is None


def test_a_large_load_is_written_once_and_not_moved(spark, data_dir, scratch, monkeypatch):
    """Calls go from the landed lines to their date folders: whole calls are not shuffled."""
    from callscope.functions.vocabulary import read_vocabulary
    from callscope.sources import binding as B
    from callscope.sources.store import write_table
    from callscope.sources.tables import read_landed

    landed = read_landed(spark, f"{data_dir}/sf0.001")
    bound = B.bind_landed(landed, read_vocabulary(landed.vocabulary))
    few = B.calls_to_store(bound)
    monkeypatch.setattr(B, "CLUSTERED_LINES", 0)
    many = B.calls_to_store(bound)
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (few, many)]
    assert "RebalancePartitions" in plans[0] and "RebalancePartitions" not in plans[1]
    for name, df in (("few", few), ("many", many)):
        write_table(df, f"{scratch}/{name}", ("data_ligacao_data",))
    rows = [sorted(map(str, spark.read.schema(B.CALLS_SCHEMA).parquet(f"{scratch}/{n}").collect())) for n in ("few", "many")]
    assert rows[0] == rows[1] and rows[0]
