"""Text normalization for categories.

Category text is compared after Unicode NFKC normalization and trimming, so
full-width Latin, half-width katakana and padded or ideographic-space variants
of one name become a single value.  Spark has no built-in NFKC, so the
normalization runs as an Arrow-batched pandas UDF over the *distinct* values
only and is joined back; adaptive execution broadcasts the mapping when its
measured size is small and falls back to a shuffle join when it is not.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nfkc_trim_text(value: str | None) -> str | None:
    """NFKC form with leading and trailing white space (U+3000 included) removed."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip()


def _nfkc_trim_batch(values: pd.Series) -> pd.Series:
    """Vectorized :func:`nfkc_trim_text` over a batch of strings."""
    return values.map(nfkc_trim_text, na_action="ignore")


# Marked nondeterministic only so the optimizer never copies a predicate on it
# through a join onto the large side, where it would run once per row.
nfkc_trim = F.pandas_udf(_nfkc_trim_batch, T.StringType()).asNondeterministic()


def normalized_values(df: DataFrame, column: str, out: str) -> DataFrame:
    """Mapping table: each distinct non-null raw value of ``column`` and its normal form."""
    from furlong.session import ship_package
    ship_package(df.sparkSession)
    raw = F.col(f"`{column}`")
    return (df.select(raw.alias("__raw")).where(raw.isNotNull()).distinct()
            .select(F.col("__raw"), nfkc_trim(F.col("__raw")).alias(out)))


def normalize_column(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Add (or replace) ``out`` with the normalized text of ``column``.

    The UDF sees each distinct value once; rows get their value through an
    equi-join on the raw text, so a null stays null.
    """
    out = out or column
    mapping = normalized_values(df, column, "__norm")
    joined = df.join(mapping, F.col(f"`{column}`") == F.col("__raw"), "left")
    if out == column:
        cols = [F.col("__norm").alias(column) if c == column else F.col(f"`{c}`") for c in df.columns]
        return joined.select(cols)
    return joined.drop("__raw").withColumnRenamed("__norm", out)


def trim_text(c: Column) -> Column:
    """Trim ASCII white space and U+3000 at both ends."""
    return F.regexp_replace(c, r"^[\s　]+|[\s　]+$", "")
