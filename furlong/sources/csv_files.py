"""CSV files read from paths: text-only, typed by inference, or mixed encodings.

* :func:`read_csv_text` reads every column as text and maps the missing-value
  tokens to null, for data that is typed later with a schema map.
* :func:`read_csv_inferred` reads numbers and booleans typed and leaves dates
  as text, as a scoring file is read; with a known schema map, prefer
  :func:`read_csv_text` followed by :func:`furlong.operators.schema.apply_schema`.
* :func:`read_csv_lines` reads a folder of files in any mix of UTF-8 and CP932
  as ``(file_name, line_no, content)`` byte lines, the input of
  :func:`furlong.sources.uploads.upload_records`, which decodes per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.sources.uploads import MISSING_TOKENS


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Header CSV with every column as text; missing-value tokens become null."""
    df = (spark.read.option("header", "true").option("escape", '"').option("inferSchema", "false")
          .option("multiLine", str(multiline).lower()).csv(path))
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with inferred bigint, double and boolean columns; dates stay text.

    The types are decided from every value with one aggregate, then applied
    as casts.
    """
    from furlong.operators.schema import infer_csv_types
    text = read_csv_text(spark, path)
    pairs = ", ".join(f"'{c}', `{c}`" for c in text.columns)
    long = text.selectExpr(f"stack({len(text.columns)}, {pairs}) AS (column_name, value)")
    kinds = {r["column_name"]: r["inferred_type"] for r in infer_csv_types(long, ["column_name"]).collect()}
    cols = []
    for c in text.columns:
        kind = kinds.get(c, "string")
        v = F.trim(F.col(f"`{c}`"))
        if kind == "boolean":
            cols.append((F.lower(v) == "true").alias(c))
        elif kind in ("bigint", "double"):
            cols.append(v.try_cast(kind).alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    return text.select(*cols)


def read_csv_lines(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Each file under ``path`` as byte lines ``(file_name, line_no, content)``.

    Files are read whole (one row per file) and split on line breaks, so the
    per-file encoding can be decided afterwards; a trailing carriage return is
    removed from each line.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    raw = files.select(name.alias("file_name"), F.col("content"))
    # Latin-1 maps every byte to one character, so splitting its text on line
    # feeds and encoding back gives the exact bytes of each line; neither UTF-8
    # nor CP932 uses the line-feed byte inside a multi-byte character.
    bytes_text = F.decode(F.col("content"), "ISO-8859-1")
    parts = raw.select("file_name", F.posexplode(F.split(bytes_text, "\n")).alias("line_no", "text"))
    content = F.encode(F.regexp_replace(F.col("text"), "\r$", ""), "ISO-8859-1")
    out = parts.select("file_name", F.col("line_no").cast("bigint"), content.alias("content"))
    last = out.groupBy("file_name").agg(F.max("line_no").alias("__last"))
    return out.join(last, "file_name").where(
        ~((F.col("line_no") == F.col("__last")) & (F.length("content") == 0))).drop("__last")
