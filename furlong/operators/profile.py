"""Table profiles: row and column counts, missing values, repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.operators.repeats import split_repeated


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column: nulls, plus NaN in floating columns (one aggregate)."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f"m{len(aggs)}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{f.name.replace(chr(39), chr(39) * 2)}', m{i}" for i, f in enumerate(df.schema.fields))
    return wide.selectExpr(f"stack({len(aggs)}, {pairs}) AS (column_name, value)")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Number of rows equal to an earlier row in every column (nulls and NaN equal).

    Only hashes of the rows are shuffled, and rows whose hash may repeat, which
    are then grouped exactly on all their columns.
    """
    _, candidates = split_repeated(df, df.columns)
    groups = candidates.groupBy(*[F.col(f"`{c}`") for c in df.columns]).count()
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("value"))


def profile_table(df: DataFrame) -> DataFrame:
    """(metric, column_name, value): rows, columns, duplicate_rows and missing per column."""
    spark = df.sparkSession
    rows = df.agg(F.count(F.lit(1)).cast("bigint").alias("value"))
    head = rows.select(F.lit("rows").alias("metric"), F.lit("").alias("column_name"), "value")
    ncols = spark.range(1).select(F.lit("columns").alias("metric"), F.lit("").alias("column_name"),
                                  F.lit(len(df.columns)).cast("bigint").alias("value"))
    dups = duplicate_rows(df).select(F.lit("duplicate_rows").alias("metric"),
                                     F.lit("").alias("column_name"), "value")
    miss = missing_counts(df).select(F.lit("missing").alias("metric"), "column_name",
                                     F.col("value").cast("bigint"))
    return head.unionByName(ncols).unionByName(dups).unionByName(miss)


def distinct_values(df: DataFrame, col: str, limit: int = 1000) -> DataFrame:
    """Distinct non-null values of ``col`` in ascending order, the first ``limit``."""
    c = F.col(f"`{col}`")
    return df.select(c.alias(col)).where(c.isNotNull()).distinct().orderBy(col).limit(limit)
