"""Near-duplicate texts by an exact join on word n-grams.

A text is the set of its five-word shingles, hashed to tokens.  Similar sets have one in
common among the first tokens of each, in any order that all sets follow, so all sets with
the same token there meet in a bucket.  Frequent tokens come last in this order, which keeps
texts with a common passage apart.  Buckets of the same sets count once, and sets that are
equal take part once.

Pairs are first screened by the parity of their tokens in each of many slots, which tells
how many tokens differ at least, then compared exactly on the whole sets.  A pair that meets in
several buckets counts in the first alone.

A large bucket holds near copies of one text or texts with a common passage.  There every
set is first compared with a few pivots, in one large bucket alone, and the links found so
far connect the sets to groups.  What large buckets hold beside their largest group may
still be linked with it.  For that their sets are dealt once more, by the rarest tokens that
a similar set can't lack, and only sets of different groups are compared.

The links within groups from large buckets are counted last.  The sets within half of the
allowed distance from a group's center are all linked with one another, so only the others
are compared, each with the whole group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.components import components
from furlong.llm.sizes import small_side
from furlong.llm.texts import mix, shingle_sets, strings, text_slices
from furlong.session import ensure_checkpoint_dir, ship_package

SHINGLE = 5
SIMILARITY = 0.8
#: Sets of a bucket that are compared pair by pair in one go.
LEAF = 256
#: Sets of a large bucket that all others are compared with first; half as many at least are expected.
PIVOTS = 64
#: One text in so many is read to find frequent tokens, and at most so many of these are used.  They only set the order.
SPARSE = 16
FREQUENT = 200_000
#: Slots of a sketch, one bit each; larger sets have twice as many, four times as many and so on.
SLOTS = 1024


def describe(similarity: float, frequent: np.ndarray) -> Callable:
    """Size, digest, sketch and first tokens of each text's set; those in ``frequent`` (ascending) come last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            tokens, first = shingle_sets(strings(part), SHINGLE)
            n = np.diff(first)
            row = np.repeat(np.arange(len(n)), n)
            hashed = mix(tokens.astype(np.uint64) + np.uint64(1))
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)]) for h in (hashed, mix(hashed))]
            digest = np.stack([s[first[1:]] - s[first[:-1]] for s in sums], 1)
            width = SLOTS << np.ceil(np.log2(np.maximum(n / SLOTS, 1))).astype(np.int64)
            begin = np.concatenate([[0], np.cumsum(width)])
            sketch = np.zeros(begin[-1] // 8, np.uint8)
            slot = begin[row] + tokens % width[row]
            np.bitwise_xor.at(sketch, slot // 8, (1 << slot % 8).astype(np.uint8))
            begin //= 8
            needed = np.where(n > 0, n - np.ceil(n * similarity - 1e-9).astype(np.int64) + 1, 0)
            often = np.searchsorted(frequent, tokens, "right") > np.searchsorted(frequent, tokens)
            before = np.concatenate([[0], np.cumsum(often)])
            rare_before = np.arange(len(tokens)) - first[row] - (before[:-1] - before[first[row]])
            rare = n - (before[first[1:]] - before[first[:-1]])
            place = np.where(often, rare[row] + before[:-1] - before[first[row]], rare_before)
            kept = place < needed[row]
            ends = np.concatenate([[0], np.cumsum(needed)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(n, pa.int64()), pa.array([d.tobytes() for d in digest], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[kept])),
                pa.array([sketch[a:b].tobytes() for a, b in zip(begin, begin[1:])], pa.binary())],
                ["doc_id", "n", "digest", "tokens", "sketch"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        tokens, first = shingle_sets(strings(part), SHINGLE)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens))],
            ["set_id", "tokens"])


def frequent_tokens(docs: DataFrame) -> np.ndarray:
    """Tokens that more than some ``LEAF`` texts seem to hold, ascending."""
    some = docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(SPARSE)) == 0)
    often = (some.mapInArrow(_sets, "set_id long, tokens array<long>").select(F.explode("tokens").alias("token"))
             .groupBy("token").agg(F.count("*").alias("texts")).where(F.col("texts") >= LEAF // SPARSE)
             .orderBy(F.desc("texts"), "token").limit(FREQUENT))
    return np.sort(often.select("token").toArrow().column("token").to_numpy())


def first_token_buckets(sets: DataFrame) -> DataFrame:
    """Buckets in which every similar pair meets: set_id and cells, the numbers of its buckets.

    A bucket holds up to 2 ** power sets.  Its number begins with the power, so the
    first bucket that two sets share is the one with the most pivots for its size.  Of
    buckets that hold the same sets one is kept.
    """
    each = sets.select("set_id", F.explode("tokens").alias("token"))
    buckets = (each.groupBy("token").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
               .where("size > 1").groupBy("size", "members").agg(F.min("token").alias("token"))
               .select("token", F.ceil(F.log2("size")).cast("int").alias("power")).checkpoint())
    cell = F.shiftleft(F.col("power").cast("long"), 57).bitwiseOR(F.col("token"))
    return each.join(small_side(buckets), "token").groupBy("set_id").agg(F.sort_array(F.collect_list(cell)).alias("cells"))


def common(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many values each two lists share; list i is values[first[i]:first[i + 1]], without repeats."""
    n = len(first) - 1
    row = np.repeat(np.arange(n), np.diff(first))
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    begins = np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.zeros(0, bool)
    kind = np.cumsum(begins) - 1
    often = np.bincount(kind) > 1 if len(values) else np.zeros(0, bool)
    row, kind = row[often[kind]], (np.cumsum(often) - 1)[kind[often[kind]]]
    out = np.zeros((n, n), np.float32)
    for low in range(0, int(often.sum()), 4096):
        inside = slice(*np.searchsorted(kind, [low, low + 4096]))
        has = np.zeros((n, 4096), np.float32)
        has[row[inside], kind[inside] - low] = 1
        out += has @ has.T
    return out


class Cell:
    """The sets that meet in one bucket, or in one pair of its blocks."""

    def __init__(self, batch: pa.RecordBatch):
        column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
        self.ids, self.n, self.copies, self.block, self.group = map(column, ("set_id", "n", "copies", "block", "group"))
        self.cell = batch.column("cell")[0].as_py()
        self.cross = batch.column("low")[0].as_py() != batch.column("high")[0].as_py()
        self.cells = self.lists(batch, "cells")
        self.batch = batch

    @staticmethod
    def lists(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
        column = batch.column(name)
        sizes = column.value_lengths().to_numpy(zero_copy_only=False)
        return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])

    def own(self, pairs: np.ndarray) -> np.ndarray:
        """Of the ``pairs`` (a square matrix) those that are to be counted in this bucket."""
        pairs = pairs & (self.group[:, None] != self.group[None, :])
        if self.cross:
            pairs &= self.block[:, None] != self.block[None, :]
        if pairs.any():
            values, first = self.cells
            row = np.repeat(np.arange(len(self.ids)), np.diff(first))
            earlier = values < self.cell
            size = np.bincount(row[earlier], minlength=len(self.ids))
            pairs &= common(values[earlier], np.concatenate([[0], np.cumsum(size)])) == 0
        return pairs


def _screen(cell: Cell, similarity: float) -> pa.RecordBatch:
    """The sets that may have a similar one here: by their sketches, not too many tokens differ."""
    sketches = [np.frombuffer(s, np.uint64) for s in cell.batch.column("sketch").to_pylist()]
    width = np.array([len(s) for s in sketches])
    differ = np.abs(cell.n[:, None] - cell.n)
    for least in np.unique(width):
        at = np.flatnonzero((width == least) | (width == 2 * least))
        sketch = np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, least)) for i in at])
        for low in range(0, len(at), 32):
            pairs = np.ix_(at[low:low + 32], at)
            unlike = np.bitwise_count(sketch[low:low + 32, None, :] ^ sketch).sum(2, dtype=np.int64)
            differ[pairs] = np.maximum(differ[pairs], unlike)
    alike = differ <= (1 - similarity) / (1 + similarity) * (cell.n[:, None] + cell.n) + 1e-6
    keep = cell.own(alike).any(1)
    return cell.batch.filter(pa.array(keep))


def _link(cell: Cell, similarity: float) -> pa.RecordBatch:
    """Links of each set in this bucket, and the least set that it is connected with here."""
    shared = common(*cell.lists(cell.batch, "tokens")).astype(np.float64)
    linked = cell.own(shared >= similarity * (cell.n[:, None] + cell.n - shared) - 1e-9)
    root = np.arange(len(cell.ids))
    while True:
        least = np.minimum(root, np.where(linked, root, len(root)).min(1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    some = linked.any(1)
    return pa.RecordBatch.from_arrays(
        [pa.array(cell.ids[some]), pa.array((linked @ cell.copies)[some]), pa.array(cell.ids[root][some])],
        ["set_id", "links", "other"])


def by_cell(work: Callable[[Cell, float], pa.RecordBatch], similarity: float) -> Callable:
    """Apply ``work`` to each run of rows that share cell, low and high, in sorted input."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "low", "high")])
            starts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            bounds = [0, *starts.tolist()]
            out = [work(Cell(batch.slice(a, b - a)), similarity) for a, b in zip(bounds, bounds[1:]) if b - a > 1]
            if out := [x for x in out if x.num_rows]:
                yield from pa.Table.from_batches(out).combine_chunks().to_batches()
            rest = batch.slice(bounds[-1])
        if rest is not None and rest.num_rows > 1:
            yield work(Cell(rest), similarity)
    return run


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")


def in_blocks(rows: DataFrame) -> DataFrame:
    """Deal the sets of each bucket to pairs of blocks, ``low`` and ``high``.

    The sets marked ``wide`` fill the first ``wide_blocks`` blocks and meet all sets of
    the bucket; the others fill ``blocks`` more and meet the wide ones alone.
    """
    own = F.when(F.col("wide"), F.pmod(F.xxhash64("set_id", F.lit(1)), "wide_blocks")).otherwise(
        F.col("wide_blocks") + F.pmod(F.xxhash64("set_id", F.lit(1)), F.greatest("blocks", F.lit(1))))
    last = F.col("wide_blocks") - 1 + F.when(F.col("wide"), F.col("blocks")).otherwise(0)
    return (rows.withColumn("block", own.cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), last.cast("int"))))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", "wide", "wide_blocks", "blocks"))


def whole_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All tokens of the sets in ``ids``: set_id and tokens."""
    wanted = small_side(ids.select(F.col("set_id").alias("doc_id")).distinct().checkpoint())
    return (docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .mapInArrow(_sets, "set_id long, tokens array<long>"))


def compare(docs: DataFrame, sets: DataFrame, rows: DataFrame, similarity: float,
            cells: DataFrame | None = None) -> DataFrame:
    """Links between sets of different ``group`` that meet in a pair of blocks: set_id, links and other.

    ``cells`` lists all buckets of each set, if pairs can meet in several.  Only sets with a
    likely partner need their list.
    """
    kind = ("cell long, low int, high int, set_id long, n long, copies long, block int, group long, sketch binary, "
            "cells array<long>")
    names = [c.split()[0] for c in kind.split(", ")]
    screened = lambda table: _dealt(table).select(names).mapInArrow(by_cell(_screen, similarity), kind)
    none = F.array().cast("array<bigint>")
    likely = screened(in_blocks(rows.join(sets.select("set_id", "n", "copies", "sketch"), "set_id")).select(
        *names[:-1], none.alias("cells"))).checkpoint()
    if cells is not None:
        likely = screened(likely.drop("cells").join(cells, "set_id")).checkpoint()
    likely = likely.drop("sketch")
    return _dealt(likely.join(whole_sets(docs, likely), "set_id")).select(*likely.columns, "tokens").mapInArrow(
        by_cell(_link, similarity), "set_id long, links long, other long").checkpoint()


def in_mixed_buckets(cells: DataFrame, roots: DataFrame) -> DataFrame:
    """The sets of those large buckets that hold several groups, with their ``group``."""
    grouped = (cells.where(F.col("power") > int(math.log2(LEAF))).join(roots, "set_id", "left")
               .select("cell", "set_id", F.coalesce("root", "set_id").alias("group")).checkpoint())
    mixed = grouped.groupBy("cell").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b")
    return grouped.join(small_side(mixed.select("cell").checkpoint()), "cell").select("set_id", "group").distinct()


def rare_token_buckets(docs: DataFrame, some: DataFrame, similarity: float) -> DataFrame:
    """Buckets by token in which every similar pair of the sets ``some`` meets: set_id, group and cells.

    A set of n tokens shares at least similarity * n of them with a similar one, so the two
    have one in common among the rarest of each, in any order that all sets follow.
    """
    each = whole_sets(docs, some).select("set_id", F.explode("tokens").alias("token")).checkpoint()
    often = each.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1").checkpoint()
    ordered = (each.join(small_side(often), "token", "left").groupBy("set_id")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("sets", F.lit(1)).alias("sets"), "token"))).alias("t")))
    needed = F.ceil(F.size("t") * F.lit(similarity) - F.lit(1e-9))
    rarest = F.slice("t", F.lit(1), (F.size("t") - needed + 1).cast("int"))
    shared = F.transform(F.filter(rarest, lambda x: x["sets"] > 1), lambda x: x["token"])
    return ordered.select("set_id", F.sort_array(shared).alias("cells")).join(some, "set_id").checkpoint()


def outside_largest_group(rows: DataFrame) -> DataFrame:
    """The buckets that hold several groups; sets outside a bucket's largest group are ``wide``."""
    sizes = (rows.groupBy("cell", "group").agg(F.count("*").alias("size")).groupBy("cell")
             .agg(F.max(F.struct("size", "group")).alias("largest"), F.sum("size").alias("all"))
             .where("all > largest.size")
             .select("cell", F.col("largest.group").alias("main"),
                     F.ceil((F.col("all") - F.col("largest.size")) / LEAF).alias("wide_blocks"),
                     F.ceil(F.col("largest.size") / LEAF).alias("blocks")).checkpoint())
    return rows.join(small_side(sizes), "cell").withColumn("wide", F.col("group") != F.col("main")).drop("main")


def near_center(docs: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """set_id, root and ``near`` of the sets in large groups.

    Near are those within half of the allowed Jaccard distance from the group's set with the
    most links.  As this distance is a metric, they are all linked with one another.
    """
    large = (members.groupBy("root").agg(F.count("*").alias("size"), F.max_by("set_id", "links").alias("center"))
             .where(F.col("size") > LEAF).select("root", "center").checkpoint())
    inside = members.join(small_side(large), "root").select("set_id", "root", "center").checkpoint()
    tokens = whole_sets(docs, inside)
    centers = (whole_sets(docs, large.select(F.col("center").alias("set_id")))
               .join(large, F.col("set_id") == F.col("center")).select("root", F.col("tokens").alias("main")).checkpoint())
    shared = F.size(F.array_intersect("tokens", "main"))
    union = F.size("tokens") + F.size("main") - shared
    return (inside.join(tokens, "set_id").join(small_side(centers, "size(main)"), "root")
            .select("set_id", "root", (shared >= union * F.lit((1 + similarity) / 2) + F.lit(1e-9)).alias("near")))


def links_within(docs: DataFrame, sets: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """All links of the sets in whole groups: set_id and links, for ``members`` with set_id, root and links so far."""
    near = near_center(docs, members, similarity).join(sets.select("set_id", "copies"), "set_id").checkpoint()
    parts = near.groupBy("root").agg(
        F.ceil(F.count_if(~F.col("near")) / LEAF).alias("wide_blocks"), F.ceil(F.count_if("near") / LEAF).alias("blocks"),
        F.sum(F.when(F.col("near"), F.col("copies"))).alias("all")).checkpoint()
    rows = (members.select("set_id", "root").join(near.select("set_id", "near"), "set_id", "left")
            .join(small_side(parts), "root", "left")
            .select("set_id", F.col("root").alias("cell"), F.col("set_id").alias("group"),
                    (~F.coalesce("near", F.lit(False))).alias("wide"),
                    F.coalesce("wide_blocks", F.lit(1)).alias("wide_blocks"), F.coalesce("blocks", F.lit(0)).alias("blocks"))
            .where("wide_blocks > 0"))
    alike = near.where("near").join(small_side(parts), "root").select(
        "set_id", (F.col("all") - F.col("copies")).alias("links"))
    return compare(docs, sets, rows, similarity).select("set_id", "links").unionByName(alike)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id and n_links of every document.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``similarity``; class_id is the least doc_id among all documents
    connected with it.  n_links counts all links of a document, those to equal
    texts included.

    A text of fewer than five words is one shingle; missing texts and texts
    without words are linked with none; repeated rows count as equal texts.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    described = docs.select("doc_id", "text").mapInArrow(
        describe(similarity, frequent_tokens(docs)),
        "doc_id long, n long, digest binary, tokens array<long>, sketch binary").checkpoint()
    sets = (described.where("n > 0").groupBy("digest")
            .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"), F.first("n").alias("n"),
                 F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch")).checkpoint())
    buckets = first_token_buckets(sets).checkpoint()
    power_of = lambda cell: F.shiftright(cell, 57).cast("int")
    home = F.array_min(F.filter("cells", lambda c: power_of(c) > int(math.log2(LEAF))))
    cells = buckets.select("set_id", home.alias("home"), F.explode("cells").alias("cell")).withColumn(
        "power", power_of("cell"))

    small = F.col("power") <= int(math.log2(LEAF))
    size = F.expr("shiftleft(1L, power)")
    pivot = F.pmod(F.xxhash64("set_id"), size) < PIVOTS
    first = cells.where(small | pivot | (F.col("cell") == F.col("home"))).select(
        "set_id", "cell", F.col("set_id").alias("group"), (small | pivot).alias("wide"),
        F.lit(1).alias("wide_blocks"), F.when(small, 0).otherwise(F.ceil(size / LEAF)).alias("blocks"))
    links = compare(docs, sets, first, similarity, buckets)
    edges = lambda table: table.select(F.col("set_id").alias("a"), F.col("other").alias("b"))
    roots = components(edges(links)).withColumnRenamed("node", "set_id")
    apart = in_mixed_buckets(cells, roots).checkpoint()
    if not apart.isEmpty():
        rare = rare_token_buckets(docs, apart, similarity)
        met = outside_largest_group(rare.select("set_id", "group", F.explode("cells").alias("cell")))
        more = compare(docs, sets, met, similarity, rare.select("set_id", "cells"))
        if not more.isEmpty():
            links = links.unionByName(more)
            roots = components(edges(more).unionByName(roots.toDF("a", "b"))).withColumnRenamed("node", "set_id")

    found = links.groupBy("set_id").agg(F.sum("links").alias("links")).join(roots, "set_id").checkpoint()
    partly = cells.where(~small).select("set_id").distinct().join(roots, "set_id").select("root").distinct().checkpoint()
    if not partly.isEmpty():
        partly = small_side(partly)
        whole = (links_within(docs, sets, found.join(partly, "root"), similarity)
                 .groupBy("set_id").agg(F.sum("links").alias("links")))
        found = found.join(partly, "root", "left_anti").select("set_id", "links", "root").unionByName(
            whole.join(roots, "set_id").select("set_id", "links", "root"))
    known = sets.select("digest", "set_id", "copies").join(found, "set_id", "left").select(
        "digest", F.coalesce("root", "set_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (described.select("doc_id", F.when(F.col("n") > 0, F.col("digest")).alias("digest"))
            .join(known, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
