"""Ordered features within groups: lags, differences, rolling and past aggregates.

Rows of a group are ordered by a sort column (ascending, nulls last) and then
by a unique row key, so ties have one defined order.  All features of one call
share a single window specification, which Spark plans as one exchange, one
sort and one window operator.

Hot groups.  A window partitioned by the group key runs each group in one
task, so a group holding a large share of the table (a placeholder code, or no
grouping at all) would serialize the job.  Groups larger than a fair task share
are therefore split into ranges of the sort key ("buckets"), cut further on
the row key where one sort value alone is too large, and windowed per
(group, bucket).  What a bucket needs from its predecessors is small and is
computed from per-bucket summaries:

* running aggregates carry the count, sum, squared deviation from the mean,
  minimum and maximum of all earlier buckets (a prefix over the bucket table);
* lags, leads and rolling frames receive the group's last rows before the
  bucket and its first rows after it ("halo" rows, as many as the longest look
  back and ahead), which join the bucket and are dropped after the window.

A bucket holds at least the table's rows over twice the shuffle partitions, so
all groups together have at most about four buckets per shuffle partition.  The
bucket table is broadcast, and the bucket boundaries are collected, behind that
bound.  Text sort columns are read as numbers, else as dates, else as text.

The summaries read the input a second time, pruned to the group, sort and
value columns; for an input that is itself the result of a shuffle this
recomputes a narrow copy of it, which costs less than writing the whole
input to shared storage and reading it back.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.functions.numeric import finite_or_keep, to_number
from furlong.operators.ordering import text_order_kind, text_order_value

ROLLING_FUNCS = ("mean", "max", "min", "std")
PAST_FUNCS = ("mean", "max", "min", "std", "count", "sum")

# A group is split when it exceeds this many rows and twice its fair share of a
# task (rows over shuffle partitions); the setting overrides the floor.
HOT_ROWS_CONF = "spark.furlong.hotGroupRows"
DEFAULT_MIN_HOT_ROWS = 100_000
MIN_SEQUENCE_SPLIT_ROWS = 10_000


@dataclass(frozen=True)
class Lag:
    """Value ``periods`` rows earlier in the group (negative: later)."""
    col: str
    periods: int = 1
    name: str | None = None

    def output(self) -> str:
        return self.name or f"{self.col}_lag_{self.periods}"


@dataclass(frozen=True)
class Diff:
    """Value minus its lag of ``periods`` rows."""
    col: str
    periods: int = 1
    name: str | None = None

    def output(self) -> str:
        return self.name or f"{self.col}_diff_{self.periods}"


@dataclass(frozen=True)
class Rolling:
    """Aggregate of the last ``window`` rows, current row included.

    Null unless the frame holds ``window`` rows and all of them are non-null.
    """
    col: str
    window: int = 3
    func: str = "mean"
    name: str | None = None

    def output(self) -> str:
        return self.name or f"{self.col}_rolling_{self.window}_{self.func}"


@dataclass(frozen=True)
class PastAgg:
    """Aggregate of all earlier rows of the group, current row excluded.

    Earlier rows of the same sort value count as earlier.  Values outside
    ``[lower, upper]`` are left out of the aggregate (their rows stay).
    ``count`` is 0 for a first row; ``std`` is the sample deviation.
    """
    col: str
    func: str = "mean"
    name: str | None = None
    lower: float | None = None
    upper: float | None = None

    def output(self) -> str:
        return self.name or f"{self.col}_groupby_agg"


Feature = Lag | Diff | Rolling | PastAgg


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _order_key(dt: T.DataType, c: Column) -> Column | None:
    """A double that orders like the sort column, for range buckets."""
    if isinstance(dt, T.TimestampNTZType):
        return to_number(c, dt)
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dt, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                       T.DoubleType, T.DecimalType)):
        return c.cast("double")
    if isinstance(dt, T.StringType):
        # the first six bytes as a number: texts compare by their bytes
        return F.conv(F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")
    return None


def _value(df: DataFrame, col: str) -> Column:
    return finite_or_keep(_q(col), df.schema[col].dataType)


def _past_input(df: DataFrame, f: PastAgg) -> Column:
    v = _value(df, f.col).cast("double")
    if f.lower is not None:
        v = F.when(v >= F.lit(float(f.lower)), v)
    if f.upper is not None:
        v = F.when(v <= F.lit(float(f.upper)), v)
    return v


def _validate(features: list[Feature]) -> None:
    for f in features:
        if isinstance(f, Rolling):
            if f.func not in ROLLING_FUNCS:
                raise ValueError(f"unknown rolling function {f.func!r}")
            if f.window < 1:
                raise ValueError("rolling window must be at least 1")
        if isinstance(f, PastAgg) and f.func not in PAST_FUNCS:
            raise ValueError(f"unknown group function {f.func!r}")


def _reach(features: list[Feature]) -> tuple[int, int]:
    """The most rows that any feature looks back and ahead."""
    back = ahead = 0
    for f in features:
        if isinstance(f, (Lag, Diff)):
            back, ahead = max(back, f.periods), max(ahead, -f.periods)
        elif isinstance(f, Rolling):
            back = max(back, f.window - 1)
    return back, ahead


def _merged_deviation(d1: Column, n1: Column, s1: Column, d2: Column, n2: Column, s2: Column) -> Column:
    """Squared deviation from the mean of two sets joined, from each one's deviation, count and sum.

    Works on the distance of the means, so values far from zero keep their digits.
    """
    apart = F.when((n1 > 0) & (n2 > 0), F.pow(s1 / n1 - s2 / n2, 2) * n1 * n2 / (n1 + n2))
    return d1 + F.coalesce(d2, F.lit(0.0)) + F.coalesce(apart, F.lit(0.0))


def _rolling_expr(v: Column, f: Rolling, frame: Window) -> Column:
    agg = {"mean": F.avg, "max": F.max, "min": F.min, "std": F.stddev_samp}[f.func]
    return F.when(F.count(v).over(frame) == f.window, agg(v).over(frame)).cast("double")


def ordered_features(df: DataFrame, group_cols: list[str], sort_col: str | None,
                     row_key: list[str], features: list[Feature],
                     hot_rows: int | None = None,
                     profile: DataFrame | None = None) -> DataFrame:
    """Add ``features`` computed per group in (sort_col, row_key) order.

    ``group_cols`` may be empty (one sequence over the whole table).  Rows whose
    group key has a null get null features.  A text ``sort_col`` orders as numbers
    if all its values are numbers, as dates if all are dates, else as text.  A group
    is split into sort-key ranges when it is larger than both ``hot_rows`` (default:
    ``spark.furlong.hotGroupRows``, 100,000) and the table over twice the shuffle
    partition count; the results do not depend on it.  ``profile`` is
    an optional cheaper frame with the same group and sort columns (such as the
    raw table before de-duplication) for sizing groups.
    """
    _validate(features)
    if not features:
        return df
    if sort_col is None and row_key:
        sort_col, row_key = row_key[0], list(row_key[1:])
    if sort_col is not None and isinstance(df.schema[sort_col].dataType, T.StringType):
        kind = text_order_kind(df, sort_col)
        if kind != "text":
            def ordered(x):
                return x.withColumn("__order", text_order_value(_q(sort_col), kind))
            return ordered_features(ordered(df), group_cols, "__order", row_key, features, hot_rows,
                                    None if profile is None else ordered(profile)).drop("__order")
    hot = None
    if sort_col is not None or not group_cols:
        hot = _hot_buckets(df if profile is None else profile, group_cols, sort_col,
                           row_key, hot_rows, features)
    if hot is None:
        return _plain(df, group_cols, sort_col, row_key, features)
    return _bucketed(df, group_cols, sort_col, row_key, features, hot)


def _order_spec(sort_col: str | None, row_key: list[str]) -> list[Column]:
    spec = [_q(sort_col).asc_nulls_last()] if sort_col else []
    return spec + [_q(k).asc_nulls_last() for k in row_key]


def _null_key_guard(group_cols: list[str]) -> Column | None:
    if not group_cols:
        return None
    cond = None
    for g in group_cols:
        c = _q(g).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def _plain(df: DataFrame, group_cols, sort_col, row_key, features) -> DataFrame:
    w = Window.partitionBy(*[_q(g) for g in group_cols]).orderBy(*_order_spec(sort_col, row_key))
    past = w.rowsBetween(Window.unboundedPreceding, -1)
    guard = _null_key_guard(group_cols)
    exprs = {}
    for f in features:
        if isinstance(f, Lag):
            e = F.lag(_value(df, f.col), f.periods).over(w)
        elif isinstance(f, Diff):
            v = _value(df, f.col)
            e = v - F.lag(v, f.periods).over(w)
        elif isinstance(f, Rolling):
            e = _rolling_expr(_value(df, f.col).cast("double"), f,
                              w.rowsBetween(1 - f.window, 0))
        else:
            v = _past_input(df, f)
            e = {"mean": F.avg, "max": F.max, "min": F.min, "std": F.stddev_samp,
                 "count": F.count, "sum": F.sum}[f.func](v).over(past)
            e = e.cast("bigint") if f.func == "count" else e.cast("double")
        exprs[f.output()] = F.when(guard, e) if guard is not None else e
    return df.withColumns(exprs)


def _hot_buckets(source: DataFrame, group_cols, sort_col, row_key, hot_rows, features):
    """Bucket bounds of the groups too large for one task, or None if there are none.

    Returns a small DataFrame (group columns, ``__bounds``: sorted split points
    ``(o, k)`` of sort key and row key; ``k`` is minus infinity for a cut
    between sort values).
    """
    spark = source.sparkSession
    okey = _order_key(source.schema[sort_col].dataType, _q(sort_col)) if sort_col else None
    if okey is None:
        return None
    gcols = [_q(g) for g in group_cols]
    counts = source.groupBy(*gcols).count() if gcols else source.agg(F.count(F.lit(1)).alias("count"))
    stats = counts.agg(F.sum("count").alias("total"), F.max("count").alias("largest"),
                       F.count(F.lit(1)).alias("groups")).first()
    total, largest = stats["total"] or 0, stats["largest"] or 0
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    floor = int(spark.conf.get(HOT_ROWS_CONF, str(DEFAULT_MIN_HOT_ROWS)))
    if not gcols:
        # one sequence over the whole table: split it as soon as it is not tiny
        floor = min(floor, MIN_SEQUENCE_SPLIT_ROWS)
    chunk = max(floor if hot_rows is None else hot_rows, math.ceil(total / (2 * parts)))
    if largest <= chunk:
        return None
    hot_groups = counts.where(F.col("count") > chunk)
    n_buckets = math.ceil(largest / chunk)
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    hot_rows_df = source.join(F.broadcast(hot_groups.select(*group_cols)), group_cols, "left_semi") \
        if gcols else source
    bounds = (hot_rows_df.groupBy(*gcols)
              .agg(F.percentile_approx(okey, fractions, 10_000).alias("__q"),
                   F.count(F.lit(1)).alias("__n")))
    points: dict = {}
    for r in bounds.collect():
        q = r["__q"] or []
        k = max(1, min(n_buckets, math.ceil(r["__n"] / chunk)))
        picked = sorted({q[int(i * len(q) / k)] for i in range(1, k)} if k > 1 and q else set())
        points[tuple(r[g] for g in group_cols)] = [(float(x), -math.inf) for x in picked]
    # A single sort value holding more than a bucket's rows is cut further on
    # the row key, so ties never pin a large block of rows to one task.  Texts
    # that share their first bytes are no ties, so they stay together.
    text = isinstance(source.schema[sort_col].dataType, T.StringType)
    rkey = None if text else _row_key_order(source, row_key)
    if rkey is not None:
        heavy = (hot_rows_df.groupBy(*gcols, okey.alias("__o")).agg(F.count(F.lit(1)).alias("__n"))
                 .where(F.col("__n") > chunk))
        if heavy.limit(1).count() > 0:
            cut = (hot_rows_df.withColumn("__o", okey).join(F.broadcast(heavy), group_cols + ["__o"], "left_semi")
                   .groupBy(*gcols, F.col("__o"))
                   .agg(F.percentile_approx(rkey, fractions, 10_000).alias("__q"),
                        F.count(F.lit(1)).alias("__n")))
            for r in cut.collect():
                q = r["__q"] or []
                k = max(1, min(n_buckets, math.ceil(r["__n"] / chunk)))
                picked = sorted({q[int(i * len(q) / k)] for i in range(1, k)} if k > 1 and q else set())
                points.setdefault(tuple(r[g] for g in group_cols), []).extend(
                    (float(r["__o"]), float(x)) for x in picked)
    data = [key + (sorted(set(p)),) for key, p in points.items()]
    point = T.StructType([T.StructField("o", T.DoubleType()), T.StructField("k", T.DoubleType())])
    schema = T.StructType([source.schema[g] for g in group_cols]
                          + [T.StructField("__bounds", T.ArrayType(point))])
    return spark.createDataFrame(data, schema)


def _count_first(items: Column, most: int, holds) -> Column:
    """How many items a condition holds for, if it holds for the first ones only; halves what is left at each step."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(int(most).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        (n + step <= F.size(items)) & holds(F.get(items, n + step - 1)), n + step).otherwise(n))


def _row_key_order(df: DataFrame, row_key: list[str]) -> Column | None:
    """The row key as an ordered double when it is one numeric or time column."""
    if len(row_key) != 1 or row_key[0] not in df.columns:
        return None
    return _order_key(df.schema[row_key[0]].dataType, _q(row_key[0]))


def _bucketed(df: DataFrame, group_cols, sort_col, row_key, features, hot: DataFrame) -> DataFrame:
    cols = df.columns
    keys = [_q(g) for g in group_cols]
    okey = _order_key(df.schema[sort_col].dataType, _q(sort_col))
    back, ahead = _reach(features)
    past = [f for f in features if isinstance(f, PastAgg)]
    value_cols = sorted({f.col for f in features if not isinstance(f, PastAgg)})

    # Bucket of each row: 0 outside hot groups; the number of bounds at or
    # below the sort key inside them (a null key sorts last, so last bucket).
    if group_cols:
        x = df.join(F.broadcast(hot), group_cols, "left")
    else:
        # one sequence: its bounds are a single small array, added as a literal
        bounds = hot.first()["__bounds"]
        x = df.withColumn("__bounds", F.array(*[
            F.struct(F.lit(float(b["o"])).alias("o"), F.lit(float(b["k"])).alias("k")) for b in bounds])
            .cast("array<struct<o:double,k:double>>"))
    most = hot.agg(F.max(F.size("__bounds"))).first()[0]
    # bucket = number of split points at or before (sort key, row key); a
    # missing sort key sorts last, a missing row key last among its ties
    rk = _row_key_order(df, row_key)

    def at_or_before(p):
        same = p["o"] == okey
        if rk is not None:
            same = same & (rk.isNull() | (p["k"] <= rk))
        return (p["o"] < okey) | same

    bucket = F.when(F.col("__bounds").isNull(), F.lit(0)).when(
        okey.isNull(), F.size("__bounds")).otherwise(_count_first(F.col("__bounds"), most, at_or_before))
    x = x.withColumn("__b", bucket.cast("int")).withColumn("__hot", F.col("__bounds").isNotNull())
    x = x.drop("__bounds")
    for i, f in enumerate(past):
        x = x.withColumn(f"__p{i}", _past_input(df, f))
    for c in value_cols:
        x = x.withColumn(f"__v_{c}", _value(df, c))

    part = keys + [F.col("__b")]
    w = Window.partitionBy(*part).orderBy(*_order_spec(sort_col, row_key))
    x = x.withColumn("__bucket_pos", F.row_number().over(w)) \
         .withColumn("__bucket_rows", F.count(F.lit(1)).over(Window.partitionBy(*part)))

    # Per (hot group, bucket): summary of the past inputs, its first and last rows.
    hot_x = x.where("__hot")
    stat_aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, _ in enumerate(past):
        p = F.col(f"__p{i}")
        stat_aggs += [F.count(p).alias(f"__c{i}"), F.sum(p).alias(f"__s{i}"),
                      (F.var_pop(p) * F.count(p)).alias(f"__d{i}"), F.min(p).alias(f"__mn{i}"),
                      F.max(p).alias(f"__mx{i}")]
    summary = hot_x.groupBy(*keys, F.col("__b")).agg(*stat_aggs)
    halo_fields = [_q(sort_col).alias("__sort")] + [_q(k).alias(f"__k{j}") for j, k in enumerate(row_key)] \
        + [F.col(f"__v_{c}") for c in value_cols] + [F.col(f"__p{i}") for i in range(len(past))]
    edges = {"__tail": F.col("__bucket_rows") - F.col("__bucket_pos") < back,
             "__head": F.col("__bucket_pos") <= ahead}
    if back or ahead:
        row = F.struct(F.col("__bucket_pos"), *halo_fields)
        ends = (hot_x.where(edges["__tail"] | edges["__head"]).groupBy(*keys, F.col("__b"))
                .agg(*[F.sort_array(F.collect_list(F.when(at, row))).alias(name) for name, at in edges.items()]))
        summary = summary.join(ends, group_cols + ["__b"], "left")

    wb = Window.partitionBy(*keys).orderBy("__b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {}
    for i, _ in enumerate(past):
        carry_cols |= {f"__cc{i}": F.coalesce(F.sum(f"__c{i}").over(before), F.lit(0)),
                       f"__cs{i}": F.coalesce(F.sum(f"__s{i}").over(before), F.lit(0.0)),
                       f"__cmn{i}": F.min(f"__mn{i}").over(before),
                       f"__cmx{i}": F.max(f"__mx{i}").over(before)}
    if back or ahead:
        none = F.slice(F.flatten(F.array("__tail")), 1, 0)
        prev = F.flatten(F.collect_list("__tail").over(wb.rowsBetween(-back, -1))) if back else none
        following = F.flatten(F.collect_list("__head").over(wb.rowsBetween(1, ahead))) if ahead else none
        carry_cols["__halo"] = F.concat(
            F.when(F.size(prev) > back, F.slice(prev, -back, back)).otherwise(prev) if back else none,
            F.slice(following, 1, ahead))
    carry = summary.withColumns(carry_cols)
    # squared deviations of all earlier buckets: each bucket adds its own and its distance from those before
    carry = carry.withColumns({
        f"__cd{i}": F.coalesce(F.sum(_merged_deviation(
            F.lit(0.0), F.col(f"__cc{i}"), F.col(f"__cs{i}"),
            F.col(f"__d{i}"), F.col(f"__c{i}"), F.col(f"__s{i}"))).over(before), F.lit(0.0))
        for i, _ in enumerate(past)})
    carry = carry.select(*keys, "__b", *[c for c in carry.columns if c.startswith(("__cc", "__cs", "__cd", "__cm"))],
                         *(["__halo"] if back or ahead else []))

    # Attach carries (small, broadcast) and add the halo rows to each bucket.
    x = x.join(F.broadcast(carry.drop("__halo")), group_cols + ["__b"], "left")
    x = x.withColumn("__is_halo", F.lit(False))
    if back or ahead:
        halo = (carry.where(F.size("__halo") > 0)
                .select(*keys, F.col("__b"), F.explode("__halo").alias("__h")))
        halo_cols = {}
        for name in x.columns:
            if name in group_cols or name == "__b":
                continue
            if name == sort_col:
                halo_cols[name] = F.col("__h.__sort")
            elif name in row_key:
                halo_cols[name] = F.col(f"__h.__k{row_key.index(name)}")
            elif name.startswith("__v_") or (name.startswith("__p") and name[3:].isdigit()):
                halo_cols[name] = F.col(f"__h.`{name}`")
            elif name == "__is_halo":
                halo_cols[name] = F.lit(True)
            else:
                halo_cols[name] = F.lit(None).cast(x.schema[name].dataType)
        halo_rows = halo.select(*keys, F.col("__b"), *[e.alias(n) for n, e in halo_cols.items()])
        x = x.unionByName(halo_rows)

    w = Window.partitionBy(*part).orderBy(*_order_spec(sort_col, row_key))
    runb = w.rowsBetween(Window.unboundedPreceding, -1)
    guard = _null_key_guard(group_cols)
    exprs = {}
    for f in features:
        if isinstance(f, Lag):
            e = F.lag(F.col(f"__v_{f.col}"), f.periods).over(w)
        elif isinstance(f, Diff):
            v = F.col(f"__v_{f.col}")
            e = v - F.lag(v, f.periods).over(w)
        elif isinstance(f, Rolling):
            e = _rolling_expr(F.col(f"__v_{f.col}").cast("double"), f,
                              w.rowsBetween(1 - f.window, 0))
        else:
            i = past.index(f)
            p = F.when(~F.col("__is_halo"), F.col(f"__p{i}"))
            n_before = F.coalesce(F.col(f"__cc{i}"), F.lit(0))
            s_before = F.coalesce(F.col(f"__cs{i}"), F.lit(0.0))
            n_here, s_here = F.count(p).over(runb), F.coalesce(F.sum(p).over(runb), F.lit(0.0))
            n, s = n_before + n_here, s_before + s_here
            if f.func == "count":
                e = n.cast("bigint")
            elif f.func == "mean":
                e = F.when(n > 0, s / n)
            elif f.func == "sum":
                e = F.when(n > 0, s)
            elif f.func == "min":
                e = F.least(F.min(p).over(runb), F.col(f"__cmn{i}"))
            elif f.func == "max":
                e = F.greatest(F.max(p).over(runb), F.col(f"__cmx{i}"))
            else:
                squares = _merged_deviation(F.coalesce(F.col(f"__cd{i}"), F.lit(0.0)), n_before, s_before,
                                            F.var_pop(p).over(runb) * n_here, n_here, s_here)
                e = F.when(n > 1, F.sqrt(squares / (n - 1)))
            if f.func != "count":
                e = e.cast("double")
        exprs[f.output()] = F.when(guard, e) if guard is not None else e
    out = x.withColumns(exprs).where(~F.col("__is_halo"))
    new = [f.output() for f in features if f.output() not in cols]
    return out.select(*[_q(c) for c in cols + list(dict.fromkeys(new))])
