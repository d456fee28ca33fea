"""A store of derived tables, kept under the cluster's shared checkpoint folder.

The enriched call table is expensive to derive (binding, per-file time-layout
decisions) and every report reads it, so it is written once as Parquet,
partitioned by call date, and reused. Date filters then prune partitions and
reports read only the columns they use.

Each write goes to a fresh folder; a row appended to a small commit log
afterwards makes it visible. A writer that dies mid-way leaves an uncommitted
folder that no reader ever sees, and a rerun writes a new one, so nothing is
ever overwritten or deleted. ``refresh=True`` rebuilds a table on request.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType
from pyspark.errors import AnalysisException

STORE_FOLDER = "callscope-store"

# Bump when the meaning of a stored table changes, so old versions are not reused.
FORMAT_VERSION = "calls-v10"

#: Files that one task writes at a time.
OPEN_FILES = 400

_COMMIT_SCHEMA = StructType([
    StructField("name", StringType(), False),
    StructField("fingerprint", StringType(), False),
    StructField("path", StringType(), False),
    StructField("committed_at", TimestampType(), False),
])


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def input_fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """Fingerprint of input files from their paths, sizes and modification times.

    File content is never read. An order-independent sum of per-file hashes, the
    file count and the total size are aggregated, so one row reaches the driver
    however many files there are.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "modificationTime", "length")
    )
    h = hashlib.sha256(f"{FORMAT_VERSION}|{salt}".encode())
    row = listing.agg(
        F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")).alias("h"),
        F.sum(F.hash("path", "modificationTime", "length").cast("decimal(38,0)")).alias("h2"),
        F.count(F.lit(1)).alias("n"),
        F.sum("length").alias("bytes"),
    ).first()
    h.update(f"agg|{row['h']}|{row['h2']}|{row['n']}|{row['bytes']}".encode())
    return h.hexdigest()[:32]


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a new Parquet table, in a folder for each value of ``partition_by``.

    A task keeps a file open for each value that it meets, so it need not sort
    its rows, which takes more disk than the table itself; only a task that
    meets more than ``OPEN_FILES`` values sorts the rest.
    """
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if not partition_by:
        writer.parquet(path)
        return
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(OPEN_FILES))
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(name, before)


class TableStore:
    """Committed, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_folder(spark)}/{STORE_FOLDER}").rstrip("/")
        self.commit_log = f"{self.root}/_commits"

    def _commit_folder(self, name: str, fingerprint: str) -> str:
        # Keyed by table and input, so a lookup lists only its own entries.
        safe = re.sub(r"[^A-Za-z0-9_.-]", "_", fingerprint)
        return f"{self.commit_log}/{name}/{safe}"

    def _commits(self, name: str, fingerprint: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(
                f"{self._commit_folder(name, fingerprint)}/*")
        except AnalysisException:
            return None

    def lookup(self, name: str, fingerprint: str) -> str | None:
        commits = self._commits(name, fingerprint)
        if commits is None:
            return None
        rows = (
            commits.where((F.col("name") == name) & (F.col("fingerprint") == fingerprint))
            .orderBy(F.col("committed_at").desc())
            .limit(1)
            .collect()
        )
        return rows[0]["path"] if rows else None

    def commit(self, name: str, fingerprint: str, path: str) -> None:
        row = [(name, fingerprint, path, datetime.now(timezone.utc).replace(tzinfo=None))]
        # Each commit is its own folder, so concurrent writers never share a
        # temporary output folder.
        (self.spark.createDataFrame(row, _COMMIT_SCHEMA)
         .coalesce(1).write.mode("errorifexists")
         .parquet(f"{self._commit_folder(name, fingerprint)}/{uuid.uuid4().hex}"))

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str, fingerprint: str,
              partition_by: tuple[str, ...] = ()) -> str:
        path = self.new_path(name)
        write_table(df, path, partition_by)
        self.commit(name, fingerprint, path)
        return path

    def save_model(self, model, name: str, fingerprint: str) -> str:
        """Save a fitted Spark ML model to a fresh folder and commit it."""
        path = self.new_path(name)
        model.write().save(path)
        self.commit(name, fingerprint, path)
        return path

    def read(self, path: str, schema: StructType | None = None, columns=None) -> DataFrame:
        """Read a stored table; an explicit schema avoids inferring partition types."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        return df.select(*columns) if columns else df

    def materialize(self, df: DataFrame, name: str, fingerprint: str | None,
                    partition_by: tuple[str, ...] = (), refresh: bool = False) -> DataFrame:
        """Store ``df`` (or reuse the committed copy for the same fingerprint)."""
        schema = df.schema
        columns = df.columns
        path = None
        if fingerprint is not None and not refresh:
            path = self.lookup(name, fingerprint)
        if path is None:
            path = self.write(df, name, fingerprint or uuid.uuid4().hex, partition_by)
        return self.read(path, schema, columns)
