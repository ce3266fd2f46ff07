"""Shards of nearly equal bytes from a k-d tree over document metadata.

Every node that stands for several shards is cut at the weighted quantile that
gives each side its share of the bytes, along the node's widest dimension, until
one node is left per shard.  All nodes of a level are cut together: two
histograms, a coarse one and one of the bin that holds the quantile, locate each
cut.  Only the tree itself, a few numbers per shard, reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furlong.session import ensure_checkpoint_dir

ROW_BYTES = 16
#: Bits of a coordinate: the metadata value, then a hash of the key that orders equal values.
VALUE_BITS, HASH_BITS, BIN_BITS = 20, 20, 14
TOP = (1 << (VALUE_BITS + HASH_BITS)) - 1
SLOT_GROUPS = 256


def _coordinate(value: Column, low: float, high: float, key: Column) -> Column:
    """``value`` scaled to VALUE_BITS, ties ordered by a hash; a missing value lies lowest."""
    scale = ((1 << VALUE_BITS) - 1) / (high - low) if high > low else 0.0
    scaled = F.coalesce(F.floor((value - F.lit(low)) * scale), F.lit(0)).cast("long")
    return scaled * (1 << HASH_BITS) + F.pmod(F.xxhash64(key), F.lit(1 << HASH_BITS))


def _literal(rows: list[list[int]]) -> Column:
    return F.array(*(F.array(*(F.lit(int(v)).cast("long") for v in row)) for row in rows))


def _descend(tree: list[list[list[int]]], coordinates: Column) -> Column:
    """The node that a row reaches: each level lists [dimension, cut, left child] of its nodes."""
    node = F.lit(0)
    if not tree:
        return node
    levels = F.array(*(_literal(level) for level in tree))

    def step(at: Column, level: Column) -> Column:
        cut = F.get(level, at)
        over = F.get(coordinates, F.get(cut, F.lit(0)).cast("int")) > F.get(cut, F.lit(1))
        return (F.get(cut, F.lit(2)) + over.cast("long")).cast("int")

    return F.aggregate(levels, node, step)


def grow_tree(rows: DataFrame, shards: int, dimensions: int) -> list[list[list[int]]]:
    """Cut ``rows`` (size, coordinates) into ``shards`` nodes; a node of one shard is passed on whole."""
    tree, parts = [], [shards]
    while max(parts) > 1:
        placed = rows.select("size", "coordinates", _descend(tree, F.col("coordinates")).alias("node"))
        widths = {r["node"]: r for r in placed.groupBy("node").agg(
            F.sum("size").alias("size"),
            *(F.min(F.col("coordinates")[d]).alias(f"low{d}") for d in range(dimensions)),
            *(F.max(F.col("coordinates")[d]).alias(f"high{d}") for d in range(dimensions))).collect()}
        axis, goal = [0] * len(parts), [0] * len(parts)
        for i, n in enumerate(parts):
            if i in widths:
                axis[i] = max(range(dimensions), key=lambda d: widths[i][f"high{d}"] - widths[i][f"low{d}"])
                goal[i] = widths[i]["size"] * (n // 2) // n
        facts = _literal([[a, g, n] for a, g, n in zip(axis, goal, parts)])
        fact = lambda k: F.get(F.get(facts, F.col("node")), F.lit(k))
        narrow = placed.where(fact(2) > 1).select("node", "size", F.get("coordinates", fact(0).cast("int")).alias("at"))
        base, reached = [0] * len(parts), [0] * len(parts)
        width = VALUE_BITS + HASH_BITS
        while width > 0:
            step = max(0, width - BIN_BITS)
            found = _literal([[b, r] for b, r in zip(base, reached)])
            own = lambda k: F.get(F.get(found, F.col("node")), F.lit(k))
            inside = narrow.where(F.shiftright("at", width) == F.shiftright(own(0), width))
            bins = inside.groupBy("node", F.shiftright("at", step).alias("bin")).agg(F.sum("size").alias("bytes"))
            sums = bins.withColumn("upto", own(1) + F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")))
            passing = sums.where(F.col("upto") >= fact(1)).groupBy("node").agg(
                F.min(F.struct("bin", "upto", "bytes")).alias("b"))
            for r in passing.collect():
                base[r["node"]] = r["b"]["bin"] << step
                reached[r["node"]] = r["b"]["upto"] - r["b"]["bytes"]
            width = step
        level, below = [], []
        for a, cut, n in zip(axis, base, parts):
            level.append([a, cut if n > 1 else TOP, len(below)])
            below += [n // 2, n - n // 2] if n > 1 else [n]
        tree.append(level)
        parts = below
    return tree


def shard_documents(docs: DataFrame, shards: int = 40, dimensions: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    A document's size is its UTF-8 length plus 16 bytes.  ``dimensions`` names
    numeric metadata columns; by default text length, source and language, the
    latter two by hash.  Shards hold nearly equal bytes whatever the metadata:
    equal values are ordered by a hash of doc_id, so a large group is cut too.  A
    shard exceeds its share by less than a few of the largest documents.  Missing
    texts have size 16 and checksum 0, missing metadata lies lowest, repeated
    rows stay together, and an empty table gives no rows.  Slots count from 0
    without gaps in every shard.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    by_hash = lambda name: F.pmod(F.xxhash64(name), F.lit(1 << VALUE_BITS)).cast("double")
    dimensions = dimensions or {"length": F.log1p(F.coalesce(F.octet_length("text"), F.lit(0))),
                                "source": by_hash("source"), "lang": by_hash("lang")}
    names = list(dimensions)
    text = F.coalesce("text", F.lit(""))
    table = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.array(*(dimensions[n].cast("double") for n in names)).alias("metadata")).checkpoint()
    ends = table.agg(*(f(F.col("metadata")[d]) for d in range(len(names)) for f in (F.min, F.max))).first()
    low, high = ([v or 0.0 for v in ends[i::2]] for i in (0, 1))
    table = table.withColumn("coordinates", F.array(*(
        _coordinate(F.col("metadata")[d], low[d], high[d], F.col("doc_id")) for d in range(len(names)))))
    tree = grow_tree(table.select("size", "coordinates"), shards, len(names))
    placed = table.select("doc_id", "size", "text_crc32", _descend(tree, F.col("coordinates")).alias("shard"),
                          F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SLOT_GROUPS)).cast("int").alias("part"))
    return with_slots(placed)


def with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0; every shard is numbered in ``part`` pieces."""
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return (placed.withColumn("place", place).join(offset, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))
