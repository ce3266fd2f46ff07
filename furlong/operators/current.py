"""Current version of keyed rows from an append-only feed.

A feed delivers every version of a row, exact repeats included; the current
table keeps, per key, the row with the greatest version timestamp.  Rows that are
the only version of their key stay where they are; the others are shuffled by
key and ranked by ``row_number()``.  Exact repeats tie completely and either copy
is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.repeats import split_repeated


def latest_versions(df: DataFrame, key: str | list[str], version_col: str,
                    tie_breakers: list[str] | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``version_col``."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(version_col).desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in (tie_breakers or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    alone, repeated = split_repeated(df, keys)
    return alone.unionByName(repeated.withColumn("__rn", F.row_number().over(w))
                             .where(F.col("__rn") == 1).drop("__rn"))


def current_results(results: DataFrame) -> DataFrame:
    """The current race results: per entry_id the latest delivered version."""
    return latest_versions(results, "entry_id", "recorded_at")


def upsert_latest(stored: DataFrame | None, incoming: DataFrame, key: str, version_col: str) -> DataFrame:
    """Merge ``incoming`` into ``stored``: per key the greatest version wins.

    On equal versions the stored row stays, so merging the same rows again
    changes nothing.  Only rows of keys that occur more than once are shuffled.
    """
    new = incoming.withColumn("__src", F.lit(1))
    both = new if stored is None else stored.select(*incoming.columns).withColumn("__src", F.lit(0)) \
        .unionByName(new)
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc_nulls_last(), F.col("__src").asc())
    alone, repeated = split_repeated(both, [key])
    return alone.unionByName(repeated.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")) \
        .drop("__src")
