"""Byte-level BPE ids against the library that defines them, in one piece and in chunks."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken

from furlong.llm import byte_pairs
from furlong.llm.byte_pairs import PATTERN, ByteCoder, decode_documents, encode_documents, split_chunk, stitch

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = ["", " ", "   ", "don't we'll x's 's ''re it' 'the", "a  b \n\n c\t d  ", "x<|endoftext|>y", "\x00a \x1c\x85 x",
       "日本語 テスト１２３ ½ é é 𝔘", "a" * 500, " " * 40 + "x" + " " * 50, "==== ---- ++", "'" * 9 + "s" * 9]
ALPHABET = ["a", "e", "s", "re", " ", " ", "'", "'s", "\n", "1", "2", ".", ",", "é", "日", "the", "  ", "ing", "𝔘"]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})


def made_up(rng, size):
    return "".join(rng.choice(ALPHABET) * rng.choice([1, 1, 1, 2, 30]) for _ in range(rng.randint(0, size)))


def test_ids_equal_the_library_and_decode_alike(library, rng):
    coder = ByteCoder(RANKS)
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for text in [*ODD, *(made_up(rng, 60) for _ in range(2000)), *("".join(f"a{c}1" for c in letters[i::500]) for i in range(500))]:
        ids = coder.encode(PATTERN.findall(text))
        assert ids.tolist() == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_chunks_are_stitched_to_the_words_of_the_whole_text(rng):
    for trial in range(5000):
        text, size, overlap = made_up(rng, 80), rng.randint(4, 40), rng.randint(1, 4)
        at = range(0, len(text), size)
        chunks = [split_chunk(text[i:i + size + overlap], i + size >= len(text)) for i in at]
        assert not text or stitch(text, chunks, size) == PATTERN.findall(text)


def test_tables_of_short_and_long_texts(documents, library, rng):
    texts = dict(enumerate(ODD)) | {100: None, 101: made_up(rng, 60_000), 102: "x" * 100_000, 103: "word " * 30_000}
    assert len(texts[101]) > 2 * byte_pairs.CHUNK
    docs = documents(texts, ids={}, bytes={}, digest={})
    docs = docs.union(docs)
    rows = encode_documents(docs, decode=True).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*texts, *texts])
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(texts[r.doc_id] or "") and r.n_tokens == len(ids)
        assert bytes(r.bytes) == (texts[r.doc_id] or "").encode()
    decoded = decode_documents(encode_documents(docs)).collect()
    assert all(bytes(r.bytes) == (texts[r.doc_id] or "").encode() for r in decoded) and len(decoded) == len(rows)
    assert encode_documents(docs.limit(0)).count() == 0
