"""Ranked search for words over a whole corpus, by Block-Max MaxScore.

Documents are indexed where they are read, in shards of some ten megabytes of text, each
an inverted index of its own: for every term the documents that hold it, in compressed
blocks that tell the highest count and the shortest document inside.  A shard answers a
query like this:

* The query's terms are put in order of the highest score each can add in the shard.  Terms
  that cannot bring a document among the best together, whatever they add, are not
  essential; candidates come from the lists of the others alone.
* The remaining lists are looked up for these candidates only, from the strongest list on.
  Before a block is decompressed, its bound must keep the candidate in the race.

A task carries the best documents of a query from shard to shard, so the bar rises; at the
end the heaps of all tasks are merged.  Corpus counts come from the index itself.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.llm.texts import SLICE_BYTES, Texts, ragged, strings, text_slices
from furlong.session import ensure_checkpoint_dir, ship_package

SHARD_BYTES = 1 << 24
BLOCK = 128
#: Queries that are sent to the tasks at a time.
QUERIES = 10_000
INDEX = ("doc_ids array<long>, lengths array<int>, terms array<long>, holders array<int>, "
         "last array<int>, width array<byte>, most array<int>, shortest array<int>, data binary")


@functools.cache
def term_characters() -> np.ndarray:
    """For each code point, whether it belongs to a term: ASCII letters and digits, and all beyond ASCII."""
    table = np.ones(0x110000, bool)
    table[:128] = [chr(c).isalnum() for c in range(128)]
    return table


def terms_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every term; only the letters A to Z are lower-cased."""
    flat = Texts([t.encode().lower().decode() for t in texts])
    start, end, row = flat.words(term_characters())
    return flat.spans.hash(start, end).view(np.int64), row


def pack(values: np.ndarray, block: np.ndarray, width: np.ndarray) -> bytes:
    """Numbers in as many bytes each (1, 2 or 4) as their block needs."""
    out = np.zeros(int(width[block].sum()), np.uint8)
    at = np.cumsum(width[block]) - width[block]
    for byte in range(4):
        some = width[block] > byte
        out[at[some] + byte] = (values[some] >> (8 * byte)) & 255
    return out.tobytes()


def build_shard(doc_ids: np.ndarray, terms: np.ndarray, doc: np.ndarray) -> dict[str, object]:
    """The index of one shard from the occurrences of terms; ``doc`` numbers the documents."""
    order = np.lexsort((doc, terms))
    terms, doc = terms[order], doc[order]
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1])])[:len(terms)])
    count = np.diff(np.append(first, len(terms)))
    lengths = np.bincount(doc, minlength=len(doc_ids))
    terms, doc = terms[first], doc[first]
    opens = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])[:len(terms)])
    holders = np.diff(np.append(opens, len(terms)))
    inside = np.arange(len(terms)) - np.repeat(opens, holders)
    begins = np.flatnonzero(inside % BLOCK == 0)
    block = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(terms))))
    gap = np.diff(doc, prepend=0)
    gap[opens] = doc[opens]  # documents as steps from the one before, from the start of the list
    most = np.maximum.reduceat(count, begins) if len(begins) else count
    large = np.maximum(np.maximum.reduceat(gap, begins), most) if len(begins) else most
    width = np.where(large < 1 << 8, 1, np.where(large < 1 << 16, 2, 4))
    ends = np.append(begins[1:], len(terms)) - 1
    return {"doc_ids": doc_ids, "lengths": lengths, "terms": terms[opens], "holders": holders, "last": doc[ends],
            "width": width, "most": most,
            "shortest": np.minimum.reduceat(lengths[doc], begins) if len(begins) else most,
            "data": pack(np.stack([gap, count], 1).ravel(), np.repeat(block, 2), width)}


def index_documents(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per shard, with all terms of its whole texts.

    Missing texts have no terms; rows without a doc_id are left out; repeated rows count each.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("terms", pa.list_(pa.int64())),
                        ("holders", pa.list_(pa.int32())), ("last", pa.list_(pa.int32())), ("width", pa.list_(pa.int8())),
                        ("most", pa.list_(pa.int32())), ("shortest", pa.list_(pa.int32())), ("data", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows, size = [], 0, 0

        def shard() -> pa.RecordBatch:
            ids, terms, doc = (np.concatenate(x) for x in zip(*parts))
            return pa.RecordBatch.from_pylist([build_shard(ids, terms, doc)], schema)

        for part in text_slices(batches, limit=min(SLICE_BYTES, shard_bytes)):
            terms, row = terms_of(strings(part))
            parts.append((part.column("doc_id").to_numpy(zero_copy_only=False), terms, row + rows))
            rows, size = rows + part.num_rows, size + part.column("text").nbytes
            if size >= shard_bytes:
                yield shard()
                parts, rows, size = [], 0, 0
        if parts:
            yield shard()

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, INDEX)


@dataclass
class Corpus:
    """What a score depends on besides the document: counts of all documents and all terms."""

    documents: int
    terms: int

    def weight(self, holders: np.ndarray) -> np.ndarray:
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * holders + 1))).astype(np.int64)

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        return 25 + 75 * lengths.astype(np.int64) * self.documents // max(self.terms, 1)

    @staticmethod
    def impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """What one term of weight 1 adds; more for more occurrences, less for longer documents."""
        count = count.astype(np.int64)
        return 1_000_000_000 * count // (1000 * count + 8 * norm)


class Shard:
    """One row of the index, opened for queries."""

    def __init__(self, row: dict[str, pa.Array], corpus: Corpus):
        column = lambda name: row[name].values.to_numpy(zero_copy_only=False)
        self.doc_ids, self.terms = column("doc_ids"), column("terms")
        self.norm = corpus.norm(column("lengths"))
        self.holders, self.last = column("holders").astype(np.int64), column("last")
        self.width = column("width").astype(np.int64)
        self.bound = corpus.impact(column("most"), corpus.norm(column("shortest")))
        self.data = np.frombuffer(row["data"].as_py(), np.uint8)
        blocks = -(-self.holders // BLOCK)
        self.block = np.concatenate([[0], np.cumsum(blocks)])  # first block of each term
        self.size = np.full(len(self.last), BLOCK)
        if len(blocks):
            self.size[self.block[1:] - 1] = self.holders - (blocks - 1) * BLOCK
        self.at = np.concatenate([[0], np.cumsum(self.size * self.width * 2)])
        self.corpus = corpus

    def find(self, term: int) -> int:
        """Number of a term in this shard, -1 if no document holds it."""
        at = int(np.searchsorted(self.terms, term))
        return at if at < len(self.terms) and self.terms[at] == term else -1

    def postings(self, term: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in some blocks of a term, ascending, and what the term adds to each."""
        docs, counts = [], []
        for width in np.unique(self.width[blocks]).tolist():
            some = blocks[self.width[blocks] == width]
            raw = self.data[ragged(self.at[some], self.size[some] * width * 2)].reshape(-1, width)
            pairs = (raw.astype(np.int64) << (8 * np.arange(width))).sum(1).reshape(-1, 2)
            size = self.size[some]
            first = np.cumsum(size) - size
            run = np.cumsum(pairs[:, 0])
            before = np.where(some > self.block[term], self.last[some - 1], 0)
            docs.append(run + np.repeat(before - run[first] + pairs[first, 0], size))
            counts.append(pairs[:, 1])
        docs, counts = np.concatenate(docs), np.concatenate(counts)
        if len(blocks) > 1:
            order = np.argsort(docs, kind="stable")
            docs, counts = docs[order], counts[order]
        return docs, self.corpus.impact(counts, self.norm[docs])

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this shard's documents, as a heap of (score, -doc_id)."""
        found = [(t, w) for t, w in zip(map(self.find, terms.tolist()), weights.tolist()) if t >= 0 and w > 0]
        lists = sorted((w * int(self.bound[self.block[t]:self.block[t + 1]].max()), t, w) for t, w in found)
        bar = best[0][0] if len(best) == k else 1
        sums = np.cumsum([0, *(bound for bound, _, _ in lists)])
        essential = int(np.searchsorted(sums[1:], bar))  # lists before this one can't reach the bar together
        if essential == len(lists):
            return best
        parts = [(d, w * i) for _, t, w in lists[essential:]
                 for d, i in [self.postings(t, np.arange(self.block[t], self.block[t + 1]))]]
        score = np.zeros(len(self.doc_ids), np.int64)
        for docs, added in parts:
            score[docs] += added
        docs = np.flatnonzero(score)
        score = score[docs]
        for at in range(essential - 1, -1, -1):
            if len(score) > k:
                bar = max(bar, int(np.partition(score, -k)[-k]))
            _, term, weight = lists[at]
            keep = score + sums[at + 1] >= bar
            docs, score = docs[keep], score[keep]
            low, high = self.block[term], self.block[term + 1]
            block = low + np.searchsorted(self.last[low:high], docs)
            inside = np.flatnonzero(block < high)
            bound = weight * self.bound[block[inside]]
            inside = inside[score[inside] + bound + sums[at] >= bar]
            if len(inside):
                holders, added = self.postings(term, np.unique(block[inside]))
                where = np.minimum(np.searchsorted(holders, docs[inside]), len(holders) - 1)
                score[inside] += np.where(holders[where] == docs[inside], weight * added[where], 0)
        if len(score) > k:
            bar = max(bar, int(np.partition(score, -k)[-k]))
        keep = score >= bar
        return heapq.nlargest(k, [*best, *zip(score[keep].tolist(), (-self.doc_ids[docs[keep]]).tolist())])[::-1]


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id, score and ``item``, a hash of its text, of the ``k`` best documents of every item.

    Equal scores go by doc_id.  Items without terms and documents with a score of 0 give no
    rows; an equal item is searched once, and texts that share an item_id are ranked
    apart.  ``index`` is read to count the corpus, and twice for every 10,000 items, so it
    should be stored.
    """
    spark = index.sparkSession
    ship_package(spark)
    total = index.agg(F.sum(F.expr("size(filter(lengths, n -> n > 0))")).alias("documents"),
                      F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("terms")).first()
    corpus = Corpus(total["documents"] or 0, total["terms"] or 0)
    items = items.select("item_id", "text", F.xxhash64("item_id", "text").alias("item")).distinct()
    groups = -(-items.count() // QUERIES)
    columns = "item_id long, item long, doc_id long, score long"
    results = spark.createDataFrame([], columns)
    for group in range(groups):
        rows = items.where(F.pmod("item", F.lit(groups)) == group).toArrow()
        terms, row = terms_of([t or "" for t in rows["text"].to_pylist()])
        wanted = np.unique(terms)
        holders = (index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
                   .join(F.broadcast(spark.createDataFrame([(t,) for t in wanted.tolist()], "term long")),
                         F.col("t.terms") == F.col("term"), "left_semi")
                   .groupBy("t.terms").agg(F.sum("t.holders")).collect())
        known = np.zeros(len(wanted), np.int64)
        for term, n in holders:
            known[np.searchsorted(wanted, term)] = n
        weights = corpus.weight(known)
        queries = []
        for i, item in enumerate(zip(rows["item_id"].to_pylist(), rows["item"].to_pylist())):
            own, repeats = np.unique(terms[row == i], return_counts=True)
            queries.append((item, own, weights[np.searchsorted(wanted, own)] * repeats))
        shared = spark.sparkContext.broadcast((queries, corpus))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries, corpus = shared.value
            best = [[] for _ in queries]
            for batch in batches:
                for i in range(batch.num_rows):
                    shard = Shard({name: batch.column(name)[i] for name in batch.schema.names}, corpus)
                    best = [shard.search(own, weight, k, b) for (_, own, weight), b in zip(queries, best)]
            rows = [(*item, -doc, score) for (item, _, _), heap in zip(queries, best) for score, doc in heap]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)], ["item_id", "item", "doc_id", "score"])

        results = results.union(index.mapInArrow(run, columns))
    order = Window.partitionBy("item_id", "item").orderBy(F.desc("score"), "doc_id")
    return (results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score", "item"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Index ``docs`` and search them for ``items``; see :func:`search`."""
    ensure_checkpoint_dir(docs.sparkSession)
    return search(index_documents(docs).checkpoint(), items, k)
