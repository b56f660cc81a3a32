"""Pair encoding: the tokens of the tokenizers library, whatever the text, and its decoding."""

import os
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offsetvault.llm.word_pairs import decode_tokens, encode_texts, tokenizer_content, vocabulary
from tests.conftest import data_root

PLAIN = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
WORDS = vocabulary(tokenizer_content(None))

# Made-up texts: marks, other scripts, special tokens inside words, long words, characters that only some take for white space.
TEXTS = ["Two words, isn't it?", None, "", " \t\n", "été Été Été ΟΔΟΣ İstanbul", "x" * 3000, "ab" * 2000, "<|endoftext|>a<|endoftext|><|startoftext|> <|endoftext|",
         "a\x1cb\x85c d e", "日本語のテキスト 😀😀 1234 ½", "word " * 20_000, "under_score-and.dots...!!!", "́ start", "a\x00b"]


def expected(text):
    ids = PLAIN.encode(text or "", add_special_tokens=False).ids
    return ids, PLAIN.decode(ids, skip_special_tokens=False)


def check(df, rows):
    got = sorted((r.doc_id, list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids)), r.decoded) for r in decode_tokens(encode_texts(df)).collect())
    assert got == sorted((i, *expected(t)) for i, t in rows)


@pytest.mark.parametrize("rows", [[*enumerate(TEXTS), (3, "again"), (3, "again")], []])
def test_texts(spark, rows):
    check(spark.createDataFrame([(i, t, b"x", "y") for i, t in rows], "doc_id long, text string, ids binary, decoded string"), rows)


def test_no_id(spark):
    df = spark.createDataFrame([(None, "one text")], "doc_id long, text string")
    assert encode_texts(df).first().doc_id is None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    docs = spark.read.parquet(f"{data_root()}/{folder}/documents.parquet").select("doc_id", "text")
    check(docs, [tuple(r) for r in docs.collect()])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=30), st.text("aehinorst", max_size=40), st.text("ab'!. ", max_size=40)), min_size=1, max_size=20))
def test_any_text(texts):
    pieces = [p for t in texts for p in t.split(" ")]
    assert [np.frombuffer(x, "<u4").tolist() for x in WORDS.encode(pieces)] == [expected(p)[0] for p in pieces]


def test_guesses_are_checked():
    """Some guesses are right and some wrong; borders tell them apart, so that only wrong ones are merged."""
    words = sorted({t.removesuffix("</w>") + u for t in list(WORDS.ids)[600:3000] for u in ("ing", "s", "the")})
    words = [w for w in words if w.isascii() and w.isalpha()]
    right = 0
    for word in words:
        tokens, _ = WORDS.proposed(WORDS.symbols([word]))
        same = tokens.tolist() == WORDS.merged(word)
        assert WORDS.stays_apart(tokens[:-1], tokens[1:]).all() == same
        right += same
    assert len(words) / 2 < right < len(words)
