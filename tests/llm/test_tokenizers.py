"""Token counts and piece ids against the libraries that define them."""

from __future__ import annotations

import os

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from furlong.llm.sentencepieces import PieceCoder, decode_documents, encode_documents
from furlong.llm.token_counts import TokenCounter, token_counts

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   ", "a", "don't we'll x's 's ''re it'", "a  b \n\n c\t d  ", "x<|endoftext|>y  <|endoftext|>", "\x00a",
       "日本語 テスト１２３ ½ é é 𝔘", "a" * 500, " " * 40 + "x" + " " * 50, "▁ a▁b", "\x1c\x85 x", "==== ---- ++"]


def samples(rng):
    alphabet = ["a", "e", "t", "h", " ", " ", "'", "s", "\n", "1", "2", ".", ",", "é", "日", "▁", "the", "  ", "ing"]
    return ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(2000)]


def test_counts_equal_the_library(rng):
    texts = samples(rng)
    reference = Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)
    assert TokenCounter(BYTES)(texts).tolist() == [len(e.ids) for e in reference]


def test_pieces_equal_the_library_and_decode_alike(rng):
    texts = samples(rng)
    model, coder = sentencepiece.SentencePieceProcessor(model_file=PIECES), PieceCoder(PIECES)
    ids, count = coder.encode(texts)
    expected = model.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == expected
    assert coder.decode(ids, count) == [model.decode(x) for x in expected]


def test_tables_with_missing_texts_and_clashing_columns(documents):
    texts = {1: None, 2: "", 3: "Hello world", 4: "x" * 3000}
    docs = documents(texts, ids={}, n_tokens={})
    counts = {r.doc_id: r for r in token_counts(docs).collect()}
    assert [(counts[i].n_bytes, counts[i].n_tokens) for i in (1, 2, 3)] == [(0, 0), (0, 0), (11, 2)]
    assert counts[4].n_bytes == 3000
    encoded = encode_documents(docs)
    assert {r.doc_id: r.text for r in decode_documents(encoded).collect()} == {i: t or "" for i, t in texts.items()}
    assert {r.doc_id: r.text for r in encode_documents(docs, decode=True).collect()} == {i: t or "" for i, t in texts.items()}
    assert token_counts(docs.limit(0)).count() == 0
