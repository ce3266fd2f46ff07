"""URL allow and block rules by a distributed sort-merge range join.

A host is written as its labels from the last to the first, so a host and all
its subdomains form one interval of the sorted keys, and intervals either nest
or lie apart.  URLs and rules are dealt to buckets of that order; each bucket is
swept once in key order with a stack of the rules still open.  A rule is copied
only to the buckets that its interval reaches, and only rules that cover a
bucket's first key are copied to more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.session import ship_package

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
END = "\U0010ffff"
SAMPLE = 4096


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, URL, 1), upper, upper.lower()), F.regexp_extract(url, URL, 2)


def _host_key(host: Column) -> Column:
    return F.concat_ws(" ", F.reverse(F.split(host, r"\.")), F.lit(""))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match the URLs of sorted buckets; rules come before the URLs that they cover."""
    bucket, stack = None, []
    for batch in batches:
        rules, verdicts = [None] * len(batch), [None] * len(batch)
        columns = (batch[c] for c in ("bucket", "key", "rule_host", "host", "path", "verdict"))
        for i, (b, key, rule_host, host, path, verdict) in enumerate(zip(*columns)):
            if b != bucket:
                bucket, stack = b, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule_host is not None:
                stack.append((key, rule_host, path, verdict))
                continue
            fitting = [r for r in stack if path.startswith(r[2]) and (host == r[1] or host.endswith("." + r[1]))]
            if fitting:
                best = max(fitting, key=lambda r: (len(r[1]) + len(r[2]), len(r[1])))
                rules[i], verdicts[i] = best[1] + best[2], best[3]
        batch["rule"], batch["matched"] = rules, verdicts
        yield batch.loc[batch["rule_host"].isna(), ["page_id", "host", "path", "rule", "matched"]]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict on every URL of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's path; the longest
    rule wins, and of equally long ones the one with the longer host.  Rules
    without a host are ignored.  Returns page_id, host, path, rule (host and
    path joined, null if none fits) and verdict (``default`` if none fits).
    Missing and malformed URLs have an empty host and path and fit no rule;
    repeated rows each get their verdict.
    """
    ship_package(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "key", F.concat(_host_key(F.col("host")), F.col("path"), F.lit(" "), F.hex(F.xxhash64("page_id"))))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a fixed number of keys, chosen by hash, sets the bounds; they shape the work, never the result
    sample = sorted(r[0] for r in urls.select(F.substring("key", 1, 200), F.xxhash64("page_id", "key").alias("h"))
                    .orderBy("h").limit(SAMPLE).collect())
    bounds = [sample[len(sample) * i // parts] for i in range(1, parts)] if sample else []
    edges = np.array([b.encode() for b in dict.fromkeys(bounds)], object)

    @F.pandas_udf("int")
    def bucket(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, key.str.encode("utf-8").to_numpy(object), "right").astype(np.int32))

    ranked = rules.where("host <> ''").select(
        _host_key(F.col("host")).alias("key"), F.col("host").alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("path"), "verdict")
    reach = F.explode(F.sequence(bucket("key"), bucket(F.concat("key", F.lit(END)))))
    events = urls.withColumn("bucket", bucket("key")).unionByName(
        ranked.withColumn("bucket", reach), allowMissingColumns=True)
    swept = (events.repartitionById(parts, F.col("bucket"))
             .sortWithinPartitions("bucket", "key", F.col("rule_host").isNull(), F.length("path"))
             .mapInPandas(_sweep, "page_id long, host string, path string, rule string, matched string"))
    return swept.select("page_id", "host", "path", "rule", F.coalesce("matched", F.lit(default)).alias("verdict"))
