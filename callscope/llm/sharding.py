"""Sharding: a reproducible shuffle of all rows into shards of equal row counts.

Rows get global numbers 0 to n-1. A keyed Feistel network permutes the numbers
on the smallest square domain that holds them, and a number that lands outside
0 to n-1 is permuted again until it lands inside (cycle walking), which keeps
the map one to one. Position p goes to shard ``p % shards``, slot
``p // shards``. Shard and slot of any row, and the row of any slot, follow
from the seed and n alone, without a lookup table or a sort of the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from callscope.llm.numbering import number_rows

ROUNDS = 6


class Shuffle:
    """A keyed permutation of 0 to ``n`` - 1 that can be computed both ways."""

    def __init__(self, n: int, seed: int):
        self.n, self.seed = n, seed
        self.side = np.uint64(max(1, int(np.ceil(np.sqrt(n)))))
        while int(self.side) ** 2 < n:
            self.side += np.uint64(1)

    def _mix(self, half: np.ndarray, turn: int) -> np.ndarray:
        key = np.uint64((self.seed * 0x9E3779B97F4A7C15 + (turn + 1) * 0xD1B54A32D192ED03) % 2**64)
        x = (half ^ key) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(31))) % self.side

    def _once(self, x: np.ndarray, back: bool) -> np.ndarray:
        left, right = x // self.side, x % self.side
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = (right + self.side - self._mix(left, turn)) % self.side, left
            else:
                left, right = right, (left + self._mix(right, turn)) % self.side
        return left * self.side + right

    def _walk(self, numbers: np.ndarray, back: bool) -> np.ndarray:
        out = self._once(numbers.astype(np.uint64), back)
        while (outside := out >= self.n).any():
            out[outside] = self._once(out[outside], back)
        return out.astype(np.int64)

    def position(self, rows: np.ndarray) -> np.ndarray:
        """The shuffled position of each row number."""
        return self._walk(rows, back=False)

    def row(self, positions: np.ndarray) -> np.ndarray:
        """The row number at each shuffled position."""
        return self._walk(positions, back=True)


def shard_rows(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Row counts of shards differ by one at most. Rows are numbered by ``keys``;
    equal rows get slots of their own. ``df`` is read several times, so pass a
    stored table. An empty table stays empty.
    """
    shuffle = Shuffle(max(1, df.count()), seed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = shuffle.position(batch.column("_row").to_numpy(zero_copy_only=False))
            rest = [c for c in batch.schema.names if c != "_row"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(at % shards, pa.int32()), pa.array(at // shards, pa.int64())],
                names=[*rest, "shard", "slot"])

    df = df.drop("shard", "slot")
    schema = StructType([*df.schema.fields, StructField("shard", IntegerType()), StructField("slot", LongType())])
    return number_rows(df, keys, "_row").mapInArrow(place, schema)


def shard_documents(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Place every document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's length in UTF-8 bytes plus 8 for its identifier. A
    null text has no bytes and the checksum of an empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).checkpoint()
    return shard_rows(rows, ["doc_id", "text_crc32"], shards, seed)
