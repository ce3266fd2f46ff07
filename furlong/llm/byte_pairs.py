"""Byte-level BPE ids of whole texts, and the bytes they stand for.

Texts are split into words by a pattern and each word is merged by itself, so a text can
be encoded in parts if they are cut between words.  Where that is shows only from the
left, so long texts are cut anywhere, into chunks that overlap:

* Every chunk is split into words as if a text began there, in parallel.
* The chunks of a text are stitched where the words of a chunk and of the one before it
  begin at the same place again, usually one word into the overlap.  A word longer than the
  overlap leaves no such place; what lies between is then split again as a whole.
* The words are encoded.  Decoding puts the bytes of the ids one after another.

A text that fits into one chunk is split and encoded where it is read.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.texts import ragged, strings, text_slices
from furlong.session import ship_package

#: What makes a word, as the rank files expect it.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that decide where a word ends, counted from its start.
AHEAD = 3
#: Wherever splitting begins, its words end where those of the whole text do from this one on.
SETTLED = 2
CHUNK = 1 << 15
OVERLAP = 1 << 9
#: Words whose ids a Python worker keeps.
REMEMBERED = 500_000


class Words(dict):
    """Ids of words by the ranks of a vocabulary, remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> list[int]:
        ids = self.merge(word.encode())
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Join neighbours of the lowest rank, leftmost first, until none is left."""
        if data in self.ranks:
            return [self.ranks[data]]
        end = [*range(1, len(data) + 1), 0]  # of the symbol that starts here; 0 once it is joined to another
        before = [*range(-1, len(data))]
        waiting = [(self.ranks[data[i:i + 2]], i, i + 1, i + 2) for i in range(len(data) - 1) if data[i:i + 2] in self.ranks]
        heapq.heapify(waiting)
        while waiting:
            _, a, b, c = heapq.heappop(waiting)
            if end[a] != b or end[b] != c:
                continue
            end[a], end[b], before[c] = c, 0, a
            for left, middle, right in ((before[a], a, c), (a, c, end[c])):
                if left >= 0 and right and (rank := self.ranks.get(data[left:right])) is not None:
                    heapq.heappush(waiting, (rank, left, middle, right))
        return [self.ranks[data[i:end[i]]] for i in range(len(data)) if end[i]]


class ByteCoder:
    """Encodes and decodes by a file of ranks: a base64 token and its id on each line."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, file)}
        self.words = Words(ranks)
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length[list(ranks.values())] = [len(t) for t in ranks]
        self.at = np.cumsum(self.length) - self.length
        self.surface = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def encode(self, words: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.words.__getitem__, words)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.surface[ragged(self.at[ids], self.length[ids])].tobytes()


@functools.cache
def coder(path: str) -> ByteCoder:
    return ByteCoder(path)


def split_chunk(text: str, last: bool) -> np.ndarray:
    """Where words begin and end in a chunk, as far as the text behind it cannot change that."""
    ends = np.cumsum([0, *map(len, PATTERN.findall(text))])
    if last:
        return ends
    sure = (ends[1:] < len(text)) & (ends[:-1] + AHEAD <= len(text))
    return ends[:1 + (len(sure) if sure.all() else int(np.argmin(sure)))]


def stitch(text: str, chunks: list[np.ndarray], size: int) -> list[str]:
    """The words of a whole text from the bounds found in its chunks, which begin every ``size`` characters."""
    known = [chunks[0]]

    def split_open(to: int) -> None:
        """Split what lies between the last known bound and ``to``, which is one."""
        since = known[-1][-1]
        if since < to:
            ends = since + np.cumsum([len(w) for w in PATTERN.findall(text[since:to + AHEAD])])
            known.append(ends[ends <= to])

    for i, bounds in enumerate(chunks[1:], 1):
        bounds = bounds + i * size
        meet = bounds[np.isin(bounds, known[-1])]
        if len(meet):
            known[-1] = known[-1][known[-1] < meet[0]]
            known = [k for k in known if len(k)] + [bounds[bounds >= meet[0]]]
        elif len(bounds) > SETTLED:
            split_open(bounds[SETTLED])
            known.append(bounds[SETTLED:][bounds[SETTLED:] > known[-1][-1]])
            known = [k for k in known if len(k)]
    split_open(len(text))
    bounds = np.concatenate(known).tolist()
    return [text[a:b] for a, b in zip(bounds, bounds[1:])]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        for doc, digest, text in zip(part.column("doc_id").to_pylist(), part.column("digest").to_pylist(), strings(part)):
            at = range(0, len(text), CHUNK)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([doc] * len(at), pa.int64()), "digest": pa.array([digest] * len(at), pa.int64()),
                "chunk": pa.array(range(len(at)), pa.int64()), "last": pa.array([i + CHUNK >= len(text) for i in at]),
                "text": pa.array([text[i:i + CHUNK + OVERLAP] for i in at], pa.string())})


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        bounds = [split_chunk(*x) for x in zip(strings(part), part.column("last").to_pylist())]
        yield part.append_column("bounds", pa.array(bounds, pa.list_(pa.int64())))


def encode_documents(docs: DataFrame, ranks: str | None = None, decode: bool = False) -> DataFrame:
    """doc_id, n_tokens and ``ids`` of each whole text, packed as unsigned 32-bit integers, lowest byte first.

    ``ranks`` is the path of a rank file readable on the executors, by default
    ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.  With ``decode``, ``bytes`` holds what the ids
    stand for, in the same pass.  Strings of special tokens are ordinary text.  Missing and
    empty texts have no ids; repeated rows stay.
    """
    ship_package(docs.sparkSession)
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    columns = "doc_id long, n_tokens long, ids binary" + ", bytes binary" * decode

    def encoded(doc_ids: pa.Array, texts: Iterator[list[str]]) -> pa.RecordBatch:
        ids = [coder(path).encode(words) for words in texts]
        out = {"doc_id": doc_ids, "n_tokens": pa.array(map(len, ids), pa.int64()),
               "ids": pa.array([i.tobytes() for i in ids], pa.binary())}
        if decode:
            out["bytes"] = pa.array([coder(path).decode(i) for i in ids], pa.binary())
        return pa.RecordBatch.from_pydict(out)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield encoded(part.column("doc_id"), map(PATTERN.findall, strings(part)))

    def stitched(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("chunk")
        text = "".join(t.as_py()[:CHUNK] for t in chunks["text"])
        words = stitch(text, [np.array(b.as_py(), np.int64) for b in chunks["bounds"]], CHUNK)
        batch = encoded(chunks["doc_id"].slice(0, 1).combine_chunks(), iter([words]))
        return pa.Table.from_batches([batch]).append_column("copies", chunks["copies"].slice(0, 1))

    rows = docs.select("doc_id", "text")
    fits = F.coalesce(F.length("text"), F.lit(0)) <= CHUNK
    chunks = (rows.where(~fits).withColumn("digest", F.xxhash64("text"))
              .mapInArrow(_cut, "doc_id long, digest long, chunk long, last boolean, text string")
              .groupBy("doc_id", "digest", "chunk", "last").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
              .mapInArrow(_split, "doc_id long, digest long, chunk long, last boolean, text string, copies long, "
                                  "bounds array<long>"))
    long_texts = (chunks.groupBy("doc_id", "digest").applyInArrow(stitched, columns + ", copies long")
                  .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies", "copy"))
    return rows.where(fits).mapInArrow(whole, columns).unionByName(long_texts)


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and ``bytes``, what the packed ``ids`` of each row stand for; missing ids give none."""
    ship_package(encoded.sparkSession)
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids"):
            out = [coder(path).decode(np.frombuffer(i.as_py() or b"", "<u4")) for i in part.column("ids")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(out, pa.binary())], ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, bytes binary")
