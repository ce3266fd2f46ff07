"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

All distinct words of a slice lie in one flat array of symbols.  In every round
each word finds its best-scored pair by a segmented minimum, all its occurrences
merge at once from the left, and the array is compacted; words without a pair
leave.  A word is cut only where no piece of the vocabulary can reach across.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from furlong.llm.texts import Texts, ragged, strings, text_slices
from furlong.session import ship_package

MARK = "▁"
NONE = np.int32(1 << 30)


class PairTable:
    """Open-addressed map from a pair of symbols to the merged piece."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (4 * len(pairs) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.zeros(1 << self.bits, np.int32)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64).reshape(-1)
        for key, slot, value in zip(keys.tolist(), self.slot(keys).tolist(), pairs.values()):
            while self.keys[slot] >= 0:
                slot = (slot + 1) & ((1 << self.bits) - 1)
            self.keys[slot], self.values[slot] = key, value

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged piece of each pair, -1 if there is none."""
        keys = left.astype(np.int64) << 32 | right
        slot = self.slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], np.int32(-1))
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


class PieceCoder:
    """Encodes and decodes like the ``sentencepiece`` library with a BPE model that falls back to bytes."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        self.size = n = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        normal = {p: i for i, p in enumerate(pieces)
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        score = np.array([model.get_score(i) for i in range(n)])
        self.rank = np.unique(-score, return_inverse=True)[1].astype(np.int32)
        pairs, later = {}, np.full(n, NONE)
        for piece, i in normal.items():
            for k in range(1, len(piece)):
                left, right = (normal.get(p, n + ord(p) if len(p) == 1 else -1) for p in (piece[:k], piece[k:]))
                if min(left, right) >= 0:
                    pairs[left, right] = i
                    for part in (left, right):
                        if part < n:
                            later[part] = min(later[part], self.rank[i])
        self.pairs = PairTable(pairs)
        #: pieces that may join a larger piece before other pairs of the same rank have merged
        self.hasty = later <= self.rank
        self.splits = not any(MARK in p.lstrip(MARK) for p in normal)
        self.symbol = np.arange(n, n + 0x110000, dtype=np.int32)
        for piece, i in normal.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        surface = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else
                   " ⁇ ".encode() if model.is_unknown(i) else p.replace(MARK, " ").encode()
                   for i, p in enumerate(pieces)]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.length = np.array([len(s) for s in surface], np.int64)
        self.at = np.cumsum(self.length) - self.length
        self.opens_blank = np.array([p.startswith(MARK) and p in normal for p in pieces])

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of every word until no pair is left; both arrays come back in word order."""
        done = []
        made = np.full(len(symbols), -1, np.int32)
        if len(symbols) > 1:
            made[:-1] = np.where(word[1:] == word[:-1], self.pairs(symbols[:-1], symbols[1:]), -1)
        while len(symbols):
            rank = np.where(made >= 0, self.rank[made], NONE)
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(rank, first)
            size = np.diff(np.append(first, len(word)))
            over = np.repeat(best == NONE, size)
            if over.any():
                done.append((symbols[over], word[over]))
                stay = ~over
                symbols, word, made, rank = symbols[stay], word[stay], made[stay], rank[stay]
                size, best = size[best < NONE], best[best < NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, size))
            near = np.concatenate([[False], (at[1:] == at[:-1] + 1) & (word[at[1:]] == word[at[:-1]])])
            run = np.flatnonzero(~near)
            take = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0
            hasty = self.hasty[made[at]]
            if hasty.any():
                leading = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
                take &= leading | ~np.isin(word[at], word[at[hasty]])
            at = at[take]
            symbols[at] = made[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, made = symbols[keep], word[keep], made[keep]
            made[at] = -1
            for left in (at, at[at > 0] - 1):
                left = left[left + 1 < len(symbols)]
                made[left] = np.where(word[left] == word[left + 1], self.pairs(symbols[left], symbols[left + 1]), -1)
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        flat = Texts([self.normalize(t) for t in texts])
        inside = np.ones(len(flat.codes), bool)
        inside[flat.start[1:] - 1] = False
        mark = flat.codes == ord(MARK)
        opens = np.zeros(len(flat.codes), bool)
        if self.splits:
            opens[1:] = mark[1:] & ~mark[:-1]
        opens[flat.start[:-1]] = True
        start = np.flatnonzero(opens & inside)
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        row = np.searchsorted(flat.start, start, "right") - 1
        end = np.minimum(np.append(start[1:], len(flat.codes)), flat.start[row + 1] - 1)
        _, example, which = np.unique(flat.spans.hash(start, end), return_index=True, return_inverse=True)
        length = (end - start)[example]
        symbols, word = self.merge(self.symbol[flat.codes[ragged(start[example], length)]],
                                   np.repeat(np.arange(len(example)), length))
        if (strange := symbols >= self.size).any():
            symbols, word = self.fall_back(symbols, word, strange)
        size = np.bincount(word, minlength=len(example))
        ids = symbols[ragged((np.cumsum(size) - size)[which], size[which])]
        return ids, np.bincount(row, weights=size[which], minlength=len(texts)).astype(np.int64)

    def fall_back(self, symbols: np.ndarray, word: np.ndarray, strange: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters outside the vocabulary as the pieces of their bytes."""
        codes = symbols[strange] - self.size
        width = np.ones(len(symbols), np.int64)
        width[strange] = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        out = np.repeat(symbols, width)
        spelled = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
        out[np.repeat(strange, width)] = self.byte[np.frombuffer(spelled, np.uint8)]
        return out, np.repeat(word, width)

    def decode(self, ids: np.ndarray, count: np.ndarray) -> list[str]:
        """The text of each run of ``count`` ids; the blank put before a text is taken off again."""
        size = self.length[ids]
        data = self.surface[ragged(self.at[ids], size)].tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(count)])].tolist()
        first = np.cumsum(count) - count
        blank = np.zeros(len(count), np.int64)
        blank[count > 0] = self.opens_blank[ids[first[count > 0]]]
        return [data[a + b:c].decode("utf-8", "replace") for a, b, c in zip(ends, blank.tolist(), ends[1:])]


@functools.cache
def coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def _model(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model: str | None = None, decode: bool = False) -> DataFrame:
    """doc_id and ``ids``, the piece ids of each whole text without begin or end ids.

    ``model`` is the path of a model file readable on the executors, by default
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.  With ``decode``, ``text`` holds what the
    ids decode to, in the same pass.  Missing and empty texts have no ids and decode to an
    empty text; repeated rows stay.
    """
    ship_package(docs.sparkSession)
    path = _model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, count = coder(path).encode(strings(part))
            ends = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
            columns = {"doc_id": part.column("doc_id"),
                       "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32()))}
            if decode:
                columns["text"] = pa.array(coder(path).decode(ids, count), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decode)


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, ids and ``text``, the text that the ids stand for; missing or no ids give an empty text."""
    ship_package(encoded.sparkSession)
    path = _model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column("ids")
                count = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                texts = coder(path).decode(ids.flatten().to_numpy(zero_copy_only=False), count)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
