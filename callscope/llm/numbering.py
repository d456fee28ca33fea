"""Row numbers within groups, without moving a group into one task.

Rows are dealt into buckets by a hash of their key. A small table of row
counts per group and bucket gives each bucket its first number; within a
bucket a window numbers the rows. A group that holds most of the table is
spread over as many tasks as it has buckets, and a lost task is redone with
the same result, since nothing depends on how rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_BUCKETS = 64
ROWS_PER_BUCKET = 50_000


def number_rows(df: DataFrame, keys: list[str], name: str, within: list[str] | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group of equal ``within`` columns.

    ``keys`` must tell the rows of a group apart; rows equal in all keys are
    numbered in any order. ``df`` is read three times, so pass a stored table.
    An empty table stays empty.
    """
    groups = within or []
    buckets = LEAST_BUCKETS + df.count() // ROWS_PER_BUCKET
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    sizes = dealt.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*keys)
    return (
        dealt.withColumn("_place", F.row_number().over(inside) - 1)
        .join(first, [*groups, "_bucket"])
        .withColumn(name, F.col("_first") + F.col("_place"))
        .drop("_bucket", "_first", "_place")
    )
