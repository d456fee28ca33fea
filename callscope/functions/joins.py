"""Join helpers with an explicit, checked broadcast decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-file side tables (one row per export file) are broadcast only up to
# this many rows; beyond it the join shuffles and adaptive execution splits
# skewed keys (one huge file) across tasks.
MAX_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, n: int) -> bool:
    """True when ``df`` has at most ``n`` rows; reads at most n + 1 of them."""
    return df.limit(n + 1).count() <= n


# Number of salt buckets a hot key is spread over when the small side is
# too large to broadcast.
SALT_BUCKETS = 32


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS, salt: Column | None = None,
               buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join ``big`` with a side that has one row per key and is usually small.

    The small side is broadcast only after its row count is checked against
    ``max_rows``. Beyond that, the join shuffles; if ``salt`` (a deterministic
    integer expression over ``big``, such as a line number) is given, each
    big row is sent to one of ``buckets`` salt buckets of its key and the
    small side is replicated once per bucket, so a key holding a large share
    of ``big`` is spread over many tasks. Each big row still meets its key's
    row exactly once, so inner, left, semi and anti joins are exact.
    """
    if has_at_most(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    if salt is None or how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        return big.join(small, on, how)
    keys = [on] if isinstance(on, str) else list(on)
    salted_big = big.withColumn("_salt", F.coalesce(F.pmod(salt.cast("bigint"), F.lit(buckets)), F.lit(0).cast("bigint")))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                                 F.lit(buckets - 1).cast("bigint"))))
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")


def spread(df: DataFrame) -> DataFrame:
    """Give costly row-wise work at least one task per core.

    A scan of a few large row groups can yield fewer partitions than cores;
    only then are the rows spread round-robin. Large inputs already have more
    splits than cores and are left as they are, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
