"""Repeatable samples and splits.

Every row's fate is a function of its key and the seed (a 64-bit hash), so
samples and splits are the same on every run and on every partitioning, and
need no shuffle beyond what the caller already has.  A sample of ``n`` rows is
a top-``n`` by hash, which Spark computes as per-partition top-``n`` lists merged
once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCALE = 1 << 30


def key_hash(keys: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(f"`{k}`") for k in keys])


def uniform(keys: list[str], seed: int) -> Column:
    """A number in [0, 1) fixed by the key and seed."""
    return F.pmod(key_hash(keys, seed), F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def sample_rows(df: DataFrame, n: int, keys: list[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, each equally likely."""
    return df.orderBy(key_hash(keys, seed), *[F.col(f"`{k}`") for k in keys]).limit(n)


def sample_each(df: DataFrame, group: str, n: int, keys: list[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of every group without replacement, each equally likely.

    A first pass counts the groups.  From its count follows a cutoff on the row's hash that
    leaves a little over ``n`` rows, so only these are ranked, however large a group is.  The
    cutoff lets eight standard deviations more than ``n`` through; fewer than ``n`` would
    come out once in some 10^15 samples.
    """
    wanted = n + 8 * math.sqrt(n) + 32
    share = df.groupBy(F.col(group).alias("__group")).agg((F.lit(wanted) / F.count(F.lit(1))).alias("__share"))
    near = df.join(share, F.col(group).eqNullSafe(F.col("__group"))).where(uniform(keys, seed) < F.col("__share"))
    order = Window.partitionBy(group).orderBy(key_hash(keys, seed), *[F.col(f"`{k}`") for k in keys])
    return near.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= n) \
        .drop("__group", "__share", "__rank")


def split_random(df: DataFrame, keys: list[str], test_size: float = 0.2, seed: int = 42,
                 name: str = "side") -> DataFrame:
    """Each row is 'valid' independently with probability ``test_size``, else 'train'."""
    return df.withColumn(name, F.when(uniform(keys, seed) < test_size, "valid").otherwise("train"))


def split_by_group(df: DataFrame, group_cols: list[str], test_size: float = 0.2, seed: int = 42,
                   name: str = "side") -> DataFrame:
    """Whole groups go to 'valid' with probability ``test_size``."""
    return split_random(df, group_cols, test_size, seed, name)
