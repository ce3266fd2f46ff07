"""Token counts of byte-level BPE from compiled finite-state transducers.

Two deterministic machines do the work.

* The splitter reads character classes and marks where a new word starts.  It
  has eight states, so the text is cut into chunks, every chunk is run from all
  states at once, and the resulting state maps compose through a parallel
  prefix scan; a last pass from the now known states marks the boundaries.
* The merger reads the bytes of a word and annotates each transition with the
  change in the number of tokens.  In BPE the last token of every prefix is
  fixed by which neighbouring tokens survive side by side, so a state is the
  list of positions from which a longer token may still reach over, with the
  token that ends there and its count.  Transitions are compiled when first
  met and kept in a table of bounded size; when it is full it starts afresh.

All words of a slice move through the merger in step, one byte a round.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.texts import Texts, strings, text_slices
from furlong.session import ship_package

MAX_STATES = 100_000
CHUNK = 64

# Character classes.  A blank right before a word joins it when it is a plain
# space (JOIN) and stands alone otherwise (LONE); an apostrophe may open a
# contraction of two or three characters.
LETTER, NUMBER, OTHER, BLANK, JOIN, LONE, SHORT, LONG = range(8)
# States of the splitter: what the current word is made of.
DONE, LETTERS, NUMBERS, OTHERS, BLANKS, JOINED, ONE_LEFT, TWO_LEFT = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and start-of-word mark for each state and class; classes from 8 on open a text."""
    opens = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, BLANK: BLANKS, JOIN: JOINED,
             LONE: DONE, SHORT: ONE_LEFT, LONG: TWO_LEFT}
    step, starts = np.zeros((8, 16), np.uint8), np.ones((8, 16), np.int8)
    for state in range(8):
        for kind in range(16):
            step[state, kind] = opens[kind % 8]
    goes_on = {(LETTERS, LETTER), (NUMBERS, NUMBER), (BLANKS, BLANK),
               *((s, k) for s in (OTHERS, JOINED) for k in (OTHER, SHORT, LONG)),
               (JOINED, LETTER), (JOINED, NUMBER)}
    for state, kind in goes_on:
        starts[state, kind] = 0
        step[state, kind] = {LETTER: LETTERS, NUMBER: NUMBERS, BLANK: BLANKS}.get(kind, OTHERS)
    starts[[ONE_LEFT, TWO_LEFT], :8] = 0
    step[ONE_LEFT, :8], step[TWO_LEFT, :8] = DONE, ONE_LEFT
    return step, starts


@functools.cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK for each code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", BLANK)):
        for run in regex.finditer(pattern, every):
            table[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    table[0xD800:0xE000] = OTHER
    return table


def split_words(flat: Texts) -> np.ndarray:
    """Which characters start a word; the line break after each text always does."""
    codes = flat.codes
    kinds = _classes()[codes]
    following = np.append(codes[1:], 10)
    after = np.append(following[1:], 10)
    last = flat.start[1:] - 1
    blank = kinds == BLANK
    ends = np.flatnonzero(blank[:-1] & ~blank[1:])  # blanks at the end of a text stay together
    kinds[ends] = np.where(codes[ends] == 32, JOIN, LONE)
    quote = np.flatnonzero(codes == 39)
    pair = following[quote].astype(np.int64) << 32 | after[quote].astype(np.int64)
    kinds[quote[np.isin(following[quote], [ord(c) for c in "stmd"])]] = SHORT
    kinds[quote[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    kinds[last] = OTHER + 8
    kinds[flat.start[:-1]] = kinds[flat.start[:-1]] % 8 + 8

    step, starts = _splitter()
    n = -(-len(kinds) // CHUNK)
    grid = np.full(n * CHUNK, OTHER, np.uint8)
    grid[:len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(n, CHUNK).T)
    flat_step = step.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (n, 1))
    for column in grid:
        maps = flat_step[maps.astype(np.intp) * 16 + column[:, None]]
    shift = 1
    while shift < n:  # inclusive prefix scan under composition of maps
        maps[shift:] = np.take_along_axis(maps[shift:], maps[:-shift].astype(np.intp), 1)
        shift *= 2
    state = np.concatenate([[DONE], maps[:-1, DONE]]).astype(np.intp)
    marks = np.empty((CHUNK, n), np.int8)
    flat_starts = starts.ravel()
    for i, column in enumerate(grid):
        at = state * 16 + column
        marks[i] = flat_starts[at]
        state = flat_step[at].astype(np.intp)
    return marks.T.reshape(-1)[:len(kinds)].astype(bool)


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Merger:
    """The transducer of one vocabulary: ``next`` and ``change`` hold what has been compiled.

    A token is built by merges of growing rank, and each symbol at its edge
    lives from the merge that made it to the merge that consumes it.  Two
    neighbouring tokens survive side by side unless some merge joins two edge
    symbols while both are alive; on equal ranks the leftmost merge goes first.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.made = {a + b: (a, b) for a, b in merges}
        self.tokens = self.made.keys() | {bytes([b]) for b in range(256)}
        self.prefixes = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.partners: dict[bytes, list[tuple[bytes, int]]] = {}
        for (a, b), rank in self.rank.items():
            self.partners.setdefault(a, []).append((b, rank))
        self.whole, self.opening, self.threats = map(functools.cache, (self._whole, self._opening, self._threats))
        self.clear()

    def clear(self) -> None:
        """Forget all transitions."""
        # pages of the tables take memory only once written; next holds the state plus one, 0 if not compiled
        self.next = np.zeros((2 * MAX_STATES, 256), np.int32)
        self.change = np.zeros((2 * MAX_STATES, 256), np.int8)
        start = ((b"", frozenset(), 0),)
        self.states, self.known = [start], {start: 0}

    def merge(self, symbols: list[bytes]) -> list[bytes]:
        """Plain BPE: merge the pair of lowest rank, leftmost first, until none is left."""
        while len(symbols) > 1:
            rank, at = min((self.rank.get(p, 1 << 60), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _whole(self, token: bytes) -> bool:
        """Whether BPE turns the token's own bytes into this token."""
        return self.merge([bytes([b]) for b in token]) == [token]

    def edge(self, token: bytes, side: int) -> Iterator[tuple[bytes, int, int]]:
        """Symbols at the left (0) or right (1) edge of a token with the ranks of their first and last moment."""
        last = len(self.rank)
        while pair := self.made.get(token):
            yield token, self.rank[pair], last
            token, last = pair[side], self.rank[pair]
        yield token, -1, last

    def _opening(self, token: bytes) -> dict[bytes, tuple[int, int]]:
        return {symbol: (first, last) for symbol, first, last in self.edge(token, 0)}

    def _threats(self, token: bytes, byte: int) -> frozenset[tuple[bytes, int]]:
        """Symbols beginning with ``byte`` that would merge with the end of ``token``, with the merge's rank."""
        return frozenset((b, rank) for a, first, last in self.edge(token, 1) for b, rank in self.partners.get(a, ())
                         if first < rank < last and b[0] == byte)

    def compile(self, state: int, byte: int) -> None:
        """Add the transition of ``state`` on ``byte``.

        A state lists the positions from which a token may still reach over:
        the bytes read since, what threatens a token starting there, and the
        tokens up to there less those up to now.
        """
        reach, token, count = [], b"", 0
        for read, threats, before in self.states[state]:
            read += bytes([byte])
            threats = (self.threats(threats, byte) if isinstance(threats, bytes) else
                       frozenset(t for t in threats if t[0].startswith(read) or read.startswith(t[0])))
            reach.append((read, threats, before))
            if read in self.tokens and self.whole(read):
                alive = self.opening(read)
                if not any(b in alive and alive[b][0] < rank <= alive[b][1] for b, rank in threats):
                    token, count = read, before + 1
        now = ((b"", token, 0), *((read, threats, before - count) for read, threats, before in reach
                                  if read in self.prefixes))
        if now not in self.known:
            self.known[now] = len(self.states)
            self.states.append(now)
            if len(self.states) > len(self.next):
                self.next = np.concatenate([self.next, np.zeros_like(self.next)])
                self.change = np.concatenate([self.change, np.zeros_like(self.change)])
        self.next[state, byte], self.change[state, byte] = self.known[now] + 1, count

    def count(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Tokens of each word ``data[start:start + length]``."""
        if len(self.states) > MAX_STATES:
            self.clear()
        order = np.argsort(-length, kind="stable")
        at, left = start[order], length[order]
        state, total = np.zeros(len(at), np.intp), np.zeros(len(at), np.int64)
        longest = int(left[0]) if len(left) else 0
        alive = len(at) - np.searchsorted(left[::-1], np.arange(longest), "right")
        for i, n in enumerate(alive):
            key = state[:n] * 256 + data[at[:n] + i]
            after = self.next.ravel()[key]
            if (new := after == 0).any():
                for k in np.unique(key[new]).tolist():
                    self.compile(*divmod(k, 256))
                after = self.next.ravel()[key]
            total[:n] += self.change.ravel()[key]
            state[:n] = after - 1
        out = np.empty_like(total)
        out[order] = total
        return out


class TokenCounter:
    """Counts the tokens a ``tokenizers`` byte-level BPE file gives, added tokens in texts included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = _byte_alphabet()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merger = Merger([tuple(bytes(alphabet[c] for c in part) for part in pair) for pair in pairs])
        self.added = [t["content"] for t in spec["added_tokens"]]

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        parts, owner, extra = texts, np.arange(len(texts)), np.zeros(len(texts), np.int64)
        if self.added and any(a in t for a in self.added for t in texts):
            cut = [regex.split("|".join(map(regex.escape, self.added)), t) for t in texts]
            extra = np.array([len(c) - 1 for c in cut])
            parts, owner = [p for c in cut for p in c], np.repeat(owner, extra + 1)
        flat = Texts(parts)
        starts = np.flatnonzero(split_words(flat))
        width = 1 + (flat.codes > 0x7F) + (flat.codes > 0x7FF) + (flat.codes > 0xFFFF)
        offset = np.concatenate([[0], np.cumsum(width)])
        data = np.frombuffer("\n".join([*parts, ""]).encode(), np.uint8)
        begin, end = offset[starts], offset[np.append(starts[1:], len(flat.codes))]
        counts = self.merger.count(data, begin, end - begin)
        sums = np.add.reduceat(counts, np.searchsorted(starts, flat.start[:-1])) if len(parts) else counts
        # the line break after each text is a word of one token
        return extra + np.bincount(owner, weights=sums - 1, minlength=len(texts)).astype(np.int64)


@functools.cache
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and ``over_limit`` for every whole text.

    ``tokenizer`` is the path of a byte-level BPE file readable on the
    executors, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.  A missing
    text counts as empty, with no bytes and no tokens; repeated rows stay.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            size = pc.cast(pc.fill_null(pc.binary_length(part.column("text")), 0), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), size, pa.array(counter(path)(strings(part)), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
