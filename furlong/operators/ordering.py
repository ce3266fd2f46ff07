"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves the whole table into one
task.  Instead the rows are range-partitioned on the sort key (Spark samples
the key to pick balanced bounds), sorted within each partition, numbered
locally, and shifted by the row counts of the partitions before them.  The
offsets table has one row per partition and is broadcast.  The explicit
partition count keeps adaptive execution from merging partitions, so the
partition index seen by the numbering and by the counts is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions.dates import is_date_text, parse_datetime
from furlong.functions.numeric import NUMBER_PATTERN, parse_number
from furlong.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order``, which must be a total order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    # stored once: a second range shuffle would sample other bounds, and the counts would not fit
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("__mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("__mid"), _LOCAL_BITS)
    counts = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(
            Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (ranged.join(F.broadcast(offsets.select("__part", "__offset")),
                        part == F.col("__part"))
            .withColumn(name, (F.col("__offset") + local + 1).cast("bigint"))
            .drop("__mid", "__part", "__offset"))


def text_order_kind(df: DataFrame, col: str) -> str:
    """How a text column sorts: as ``number`` or ``date`` if all its values are such, else as ``text``."""
    c = F.col(f"`{col}`")
    present = c.isNotNull()
    row = df.agg(F.bool_and(F.when(present, F.trim(c).rlike(NUMBER_PATTERN))).alias("num"),
                 F.bool_and(F.when(present, is_date_text(c) & parse_datetime(c).isNotNull())).alias("date")
                 ).first()
    if row["num"] is not False:
        return "number"
    return "date" if row["date"] else "text"


def text_order_value(text: Column, kind: str) -> Column:
    """The value that a text sorts by, under the kind of its column."""
    return {"number": parse_number, "date": parse_datetime}.get(kind, lambda c: c)(text)


def text_sort_key(df: DataFrame, col: str) -> list[Column]:
    """Sort keys reading a text column as numbers, else dates, else text.

    One aggregate decides for the whole column.  Use as
    ``df.orderBy(*text_sort_key(df, col), row_key)``.
    """
    return [text_order_value(F.col(f"`{col}`"), text_order_kind(df, col)).asc_nulls_last()]
