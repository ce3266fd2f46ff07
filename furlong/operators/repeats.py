"""Rows whose key stands alone in a table, told apart from those whose key may repeat.

Most rows of a feed are the only ones of their key, and need not be moved to find that out.
Only hashes of the keys are shuffled; those that repeat mark bits in a small table of fixed
size, which every task gets.  A row without a mark is surely alone.  A marked one may still
be, so marked rows have to be compared exactly; the fuller the table of marks, the more
rows are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries of 64 marks each that tasks get at most.
MARK_WORDS = 1 << 20


def split_repeated(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that are alone with their key, and all others (with some that are alone too)."""
    key_hash = F.xxhash64(*[F.col(f"`{k}`") for k in keys])
    word, bit = F.pmod("__hash", F.lit(MARK_WORDS)), F.expr("shiftleft(1L, CAST(shiftrightunsigned(__hash, 58) AS INT))")
    marks = (df.groupBy(key_hash.alias("__hash")).count().where("count > 1")
             .groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__marks")))
    rows = df.withColumn("__hash", key_hash).withColumn("__word", word).join(F.broadcast(marks), "__word", "left")
    marked = F.coalesce(F.col("__marks").bitwiseAND(bit) != 0, F.lit(False))
    columns = [F.col(f"`{c}`") for c in df.columns]
    return rows.where(~marked).select(*columns), rows.where(marked).select(*columns)
