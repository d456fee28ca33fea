"""Exact 1..n ranking over tables that grow with the data.

``row_number()`` over an unpartitioned window moves every row into a single
task. For tables whose size is bounded (days of a period, two-digit area
codes) that is fine; for tables that grow with the data (agents, phone
numbers) ``global_row_number`` ranks in parallel instead:

1. range-partition and sort by the ordering (distributed sort);
2. cut the lineage with a reliable checkpoint, so the partitioning is fixed;
3. count rows per partition (one small row per partition) and turn the counts
   into starting offsets;
4. rank = partition offset + position within the partition.

The offsets table has one row per partition, a proven bound, so it is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tables up to this many rows are ranked with a single-task window, which
# is cheaper than a checkpointed distributed sort for small inputs.
SINGLE_TASK_MAX_ROWS = 100_000


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      single_task_max_rows: int = SINGLE_TASK_MAX_ROWS) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order."""
    if df.limit(single_task_max_rows + 1).count() <= single_task_max_rows:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    tagged = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_pos", "_offset")
    )
